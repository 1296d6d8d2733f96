"""Vectorized NumPy kernels for tokenizing and hashing batches of texts without per-word Python overhead."""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LONGEST_PACKED_WORD = 48


class Texts(NamedTuple):
    """Texts in one byte buffer, padded with eight trailing spaces. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, values = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(values or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(np.append(data, np.full(8, ord(" "), np.uint8)), bounds - bounds[0])

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return self._replace(data=self.data | (is_upper.view(np.uint8) << 5))

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes starting at each byte offset, as little-endian uint64 values."""
        return np.ndarray(self.bounds[-1], "<u8", self.data, strides=(1,))


class Words(NamedTuple):
    """Byte offsets and hashes of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split ``texts`` on ASCII whitespace and hash each word."""
        is_word_byte = (texts.data != ord(" ")) & (
            (texts.data < ord("\t")) | (texts.data > ord("\r"))
        )
        continues_word = is_word_byte & np.roll(is_word_byte, 1)
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word)
        ends = np.flatnonzero(is_word_byte & ~np.roll(continues_word, -1)) + 1
        return cls(
            starts,
            ends,
            _hash_ranges(texts, starts, ends),
            np.searchsorted(starts, texts.bounds),
        )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 ``values`` in place using the SplitMix64 finalizer."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_at_offsets(
    values: np.ndarray, starts: np.ndarray, offsets: Iterable[int]
) -> np.ndarray:
    """Hash the sequence of ``values`` at the given ``offsets`` from each start index."""
    hashes = np.ones(len(starts), np.uint64)
    for offset in offsets:
        hashes += values[offset:][starts]
        mix_bits(hashes)
    return hashes


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in an array split at ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each segment of ``values`` in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    return values


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into index ranges whose total size, excluding the last row of each, is below ``limit``."""
    starts = np.flatnonzero(
        run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // limit)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def _hash_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    octets, lengths = texts.octets(), ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, _LONGEST_PACKED_WORD, 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        excess_bits = 8 * np.maximum(offset + 8 - lengths[active], 0).astype(np.uint64)
        hashes[active] = mix_bits(
            hashes[active] + (octets[starts[active] + offset] << excess_bits)
        )
    for index in np.flatnonzero(lengths > _LONGEST_PACKED_WORD):
        hashes[index] = int.from_bytes(
            blake2b(texts.data[starts[index] : ends[index]], digest_size=8).digest()
        )
    return hashes
