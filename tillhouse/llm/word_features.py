"""Text features for the quality classifier: ratios for its labelling functions and hashed features for its scorer."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.kernels import (
    Texts,
    Words,
    batch_ranges,
    owners,
    run_starts,
    mix_bits,
    sort_segments,
)

RATIO_FEATURES = (
    "plain",
    "marked",
    "letterless",
    "capitals",
    "short",
    "exclaimed",
    "stutter",
    "distinct",
    "distinct_pairs",
)

_LOWER, _UPPER, _OTHER_SCRIPT, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_BATCH_BYTES = 1 << 20


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.where(np.arange(256) < 128, _SYMBOL, _OTHER_SCRIPT).astype(
        np.uint8
    )
    class_by_chars = {
        string.whitespace: 0,
        string.ascii_lowercase: _LOWER,
        string.ascii_uppercase: _UPPER,
        string.digits: _DIGIT,
        ".,;:?'\"()-": _PUNCTUATION,
        "!": _EXCLAMATION,
    }
    for chars, char_class in class_by_chars.items():
        byte_classes[list(chars.encode())] = char_class
    return byte_classes


_BYTE_CLASSES = _build_byte_classes()


class WordFeatures:
    """The words in a batch of texts and their character classes. Non-ASCII characters count as letters."""

    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        self._words = words = Words.of(texts)
        self._kinds = np.bitwise_or.reduceat(
            _BYTE_CLASSES.take(texts.data), words.starts
        )
        self._last_kinds = _BYTE_CLASSES[texts.data[words.ends - 1]]
        self.n_words = np.diff(words.bounds)
        self.owners = owners(words.bounds)
        self._stutters = ~run_starts(words.hashes, self.owners)

    @classmethod
    def in_batches(cls, column: pa.Array) -> Iterator["WordFeatures"]:
        """Yield features for a binary column in batches of about 1 MB of text."""
        for begin, end in batch_ranges(
            pc.binary_length(column).to_numpy(), _BATCH_BYTES
        ):
            yield cls(column[begin:end])

    def mean(self, word_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``word_values`` for each text, or 0 for a text with no words."""
        return np.bincount(self.owners, word_values, len(self.n_words)) / np.maximum(
            self.n_words, 1
        )

    def shares(self) -> dict[str, np.ndarray]:
        """Return the fraction of each text's words that match each feature in ``RATIO_FEATURES``."""
        words, char_classes = self._words, self._kinds
        has_letter = char_classes & (_LOWER | _UPPER | _OTHER_SCRIPT) != 0
        prev_hashes = np.where(
            run_starts(self.owners), np.uint64(0), np.roll(words.hashes, 1)
        )
        flags = {
            "plain": has_letter
            & (char_classes & (_DIGIT | _EXCLAMATION | _SYMBOL) == 0),
            "marked": char_classes & _SYMBOL != 0,
            "letterless": ~has_letter,
            "capitals": char_classes & (_LOWER | _UPPER) == _UPPER,
            "short": (char_classes | _LOWER | _OTHER_SCRIPT == _LOWER | _OTHER_SCRIPT)
            & (words.ends - words.starts <= 4),
            "exclaimed": self._last_kinds == _EXCLAMATION,
            "stutter": self._stutters,
            "distinct": run_starts(
                self.owners, sort_segments(words.hashes.copy(), words.bounds)
            ),
            "distinct_pairs": run_starts(
                self.owners,
                sort_segments(mix_bits(prev_hashes) + words.hashes, words.bounds),
            ),
        }
        return {name: self.mean(flags[name]) for name in RATIO_FEATURES}

    def hashed(self, num_features: int) -> list[np.ndarray]:
        """Return three hashed feature indices per word: the word, its shape, and whether it repeats the previous word.

        The shape encodes the word's length, its character classes and the class of its last character. Words are
        hashed into the lower half of the feature space to avoid collisions with the few features in the upper half.
        """
        words = self._words
        half_size = np.uint64(num_features // 2)
        shapes = np.minimum(words.ends - words.starts, 12).astype(np.uint64)
        for char_classes in (self._kinds, self._last_kinds):
            shapes = shapes << 8 | char_classes
        upper_ids = (
            half_size + mix_bits(feature) % half_size
            for feature in (shapes, self._stutters.astype(np.uint64))
        )
        return [ids.astype(np.int64) for ids in (words.hashes % half_size, *upper_ids)]
