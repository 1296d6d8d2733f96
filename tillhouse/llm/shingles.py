"""Build word shingle sets for a corpus, sorted in a global order with the rarest shingles first."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import levels_to_counts, map_with_frequencies
from tillhouse.llm.kernels import (
    Texts,
    Words,
    owners,
    run_starts,
    mix_bits,
    sort_segments,
)
from tillhouse.storage.staging import stage

_SHINGLE_SET_SCHEMA = (
    "text_id bigint, size bigint, shared array<bigint>, list_cost double"
)


class _Shingles(NamedTuple):
    text_ids: pa.Array
    owners: np.ndarray
    keys: np.ndarray


def build_shingle_sets(
    texts_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return each text's shingle set ``size`` and the columns needed for a similarity join at ``threshold``.

    ``texts_df`` is the output of ``stage_distinct_texts``. Shingles are 64-bit hashes of ``shingle_size`` words,
    with ASCII letters lowercased; a shorter text with at least one word yields a single shingle. ``shared`` holds
    the shingles that may also occur in another text. It is empty if there are too few to reach the threshold,
    which is true of most texts. ``list_cost`` estimates the total length of the inverted lists for the set's prefix.
    """
    return stage(
        map_with_frequencies(
            texts_df,
            lambda batch: _distinct_shingles(batch, shingle_size),
            lambda shingles, freq_levels: _build_ordered_sets(
                shingles, freq_levels, threshold
            ),
            _SHINGLE_SET_SCHEMA,
        )
    )


def _distinct_shingles(batch: pa.RecordBatch, shingle_size: int) -> _Shingles:
    words = Words.of(Texts.of(batch["text"]).lower())
    text_idx = owners(words.bounds)
    n_words = len(words.hashes)
    words_remaining = words.bounds[1:][text_idx] - np.arange(n_words)
    padded_hashes = np.append(words.hashes, np.zeros(shingle_size, np.uint64))
    keys = np.ones(n_words, np.uint64)
    for offset in range(shingle_size):
        keys += padded_hashes[offset : offset + n_words] * (words_remaining > offset)
        mix_bits(keys)
    is_shingle_start = (words_remaining >= shingle_size) | run_starts(text_idx)
    text_idx = text_idx[is_shingle_start]
    keys = keys[is_shingle_start]
    sort_segments(keys, np.searchsorted(text_idx, np.arange(len(batch) + 1)))
    is_distinct = run_starts(text_idx, keys)
    return _Shingles(batch["text_id"], text_idx[is_distinct], keys[is_distinct])


def _build_ordered_sets(
    shingles: _Shingles, freq_levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    text_ids, text_idx, keys = shingles
    sizes = np.bincount(text_idx, minlength=len(text_ids))
    n_shared = np.bincount(text_idx[freq_levels > 0], minlength=len(text_ids))
    slack = n_shared - -(-sizes * threshold.numerator // threshold.denominator)
    is_candidate = (freq_levels > 0) & (slack >= 0)[text_idx]
    text_idx = text_idx[is_candidate]
    keys = keys[is_candidate]
    freq_levels = freq_levels[is_candidate]
    # Each text's keys are already sorted, and a stable sort preserves that order within a frequency level.
    order = np.argsort(text_idx * 256 + freq_levels, kind="stable")
    bounds = np.searchsorted(text_idx, np.arange(len(text_ids) + 1))
    in_prefix = np.arange(len(text_idx)) - bounds[text_idx] <= slack[text_idx]
    list_cost = np.bincount(
        text_idx[in_prefix],
        levels_to_counts(freq_levels[order][in_prefix]),
        len(text_ids),
    ).astype(float)
    shared = pa.ListArray.from_arrays(
        bounds.astype(np.int32), keys[order].view(np.int64)
    )
    return pa.table(
        {"text_id": text_ids, "size": sizes, "shared": shared, "list_cost": list_cost}
    )
