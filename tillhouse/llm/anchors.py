"""Sample sparse anchor positions that are consistent across all occurrences of a repeated window.

A text is a sequence of tokens, either bytes or words. A window's anchor is the position, among its first few,
whose n-gram has the minimum hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). This depends only on the
window's content, so identical windows have anchors at the same offset, and adjacent windows usually share one.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.corpus import map_with_frequencies
from tillhouse.llm.kernels import Texts, hash_at_offsets, run_starts, mix_bits
from tillhouse.storage.staging import stage

_ANCHOR_SCHEMA = "text_id bigint, number int, place int, depth int, first int, count int, name bigint"

# Winnow this many positions at a time so that the working arrays fit in the CPU cache.
_SLICE_SIZE = 1 << 15


class SamplingConfig(NamedTuple):
    """Configuration for sampling anchors from windows of ``window`` tokens.

    ``grams`` returns an integer for the n-gram of ``gram`` tokens at each position, and the start offsets of the
    texts. An anchor's fingerprint is a hash of the ``name_length`` tokens starting at it, which must lie within
    every window that it anchors.
    """

    window: int
    name_length: int
    gram: int
    grams: Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def anchor_spacing(window_size: int) -> int:
    """Return the number of candidate anchor positions per window, which is also the maximum gap between anchors."""
    return max(1, window_size // 3)


class _Anchors(NamedTuple):
    block: pa.RecordBatch
    bounds: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray


def find_repeated_anchors(
    texts: DataFrame, config: SamplingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the anchors whose fingerprint may be duplicated, and the windows already known to repeat.

    ``texts`` is the output of ``stage_distinct_texts``. Each row of both results covers ``count`` windows
    starting at ``first`` in text ``text_id``; all other windows are unique. Anchor rows also have a fingerprint
    (``name``), a position (``place``), a sequence number (``number``) and a ``depth``: the number of consecutive
    anchors, starting at this one, that are fully determined by every window it anchors.

    A window is known to repeat if its text has exact duplicates or it lies in the interior of a periodic region.
    """
    rows = stage(
        map_with_frequencies(
            texts,
            lambda batch: _sample_anchors(batch, config),
            lambda anchors, frequency_levels: _build_anchor_rows(
                anchors, frequency_levels > 0, config
            ),
            _ANCHOR_SCHEMA,
        )
    )
    return rows.filter("name IS NOT NULL"), rows.filter("name IS NULL").select(
        "text_id", "first", "count"
    )


def winnow(grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Select the leftmost minimum hash in each sliding window of ``width`` n-grams.

    Returns the selected positions and, for each, the start of the first window that selects it.
    """
    positions = [np.empty(0, np.int64)]
    first_windows = [np.empty(0, np.int64)]
    for offset in range(0, len(grams) - width + 1, _SLICE_SIZE):
        minima = mix_bits(grams[offset : offset + _SLICE_SIZE + width - 1].copy()) << 32
        minima |= np.arange(len(minima), dtype=np.uint64)
        covered = 1
        while step := min(covered, width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        change_indices = np.flatnonzero(run_starts(minima))
        positions.append(
            offset + minima[change_indices].astype(np.uint32).astype(np.int64)
        )
        first_windows.append(offset + change_indices)
    is_new = run_starts(np.concatenate(positions))
    return np.concatenate(positions)[is_new], np.concatenate(first_windows)[is_new]


def _sample_anchors(batch: pa.RecordBatch, config: SamplingConfig) -> _Anchors:
    """Winnow the batch's concatenated texts, then exclude windows that cross a text boundary."""
    grams, bounds = config.grams(Texts.of(batch["text"]))
    positions, first_windows = winnow(grams, anchor_spacing(config.window))
    text_indices = np.searchsorted(bounds, positions, "right") - 1
    starts = bounds[text_indices]
    ends = bounds[text_indices + 1]
    stops = np.minimum(
        np.append(first_windows, len(grams))[1:], ends - config.window + 1
    )
    first_windows = np.maximum(first_windows, starts)
    fits = (positions + config.name_length <= ends) & (ends - starts >= config.window)
    last_gram = config.name_length - config.gram
    fingerprints = hash_at_offsets(
        grams, positions[fits], [*range(0, last_gram, config.gram), last_gram]
    )
    return _Anchors(
        batch,
        bounds,
        text_indices[fits],
        positions[fits],
        first_windows[fits],
        np.maximum(stops - first_windows, 0)[fits],
        fingerprints,
    )


def _build_anchor_rows(
    anchors: _Anchors, is_repeated: np.ndarray, config: SamplingConfig
) -> pa.Table:
    batch, bounds, text_indices, positions, first_windows, counts, fingerprints = (
        anchors
    )
    text_ids = batch["text_id"].to_numpy()
    anchor_indices = np.arange(len(positions))
    max_lookahead = config.window - 2 * anchor_spacing(config.window) - config.gram + 2
    columns = {
        "number": anchor_indices,
        "place": positions - bounds[text_indices],
        "depth": np.searchsorted(positions, positions + max_lookahead, "right")
        - anchor_indices,
        "first": first_windows - bounds[text_indices],
        "count": counts,
    }
    is_periodic = _is_periodic_interior(anchors, config)
    selected = is_repeated & ~is_periodic
    sampled = _to_arrow_table(
        text_ids[text_indices[selected]],
        **{name: values[selected] for name, values in columns.items()},
    )

    run_offsets = np.flatnonzero(run_starts(is_periodic))
    periodic_starts = run_offsets[is_periodic[run_offsets]]
    periodic_counts = np.add.reduceat(counts, run_offsets)[is_periodic[run_offsets]]
    periodic = _to_arrow_table(
        text_ids[text_indices[periodic_starts]],
        first=columns["first"][periodic_starts],
        count=periodic_counts,
    )

    window_counts = np.diff(bounds) - config.window + 1
    is_duplicate = (batch["copies"].to_numpy() > 1) & (window_counts > 0)
    duplicates = _to_arrow_table(
        text_ids[is_duplicate],
        first=np.zeros(is_duplicate.sum()),
        count=window_counts[is_duplicate],
    )

    fingerprinted = sampled.append_column(
        "name", pa.array(fingerprints[selected].view(np.int64))
    )
    return pa.concat_tables(
        [fingerprinted, periodic, duplicates], promote_options="default"
    )


def _is_periodic_interior(anchors: _Anchors, config: SamplingConfig) -> np.ndarray:
    """Flag anchors that have a full window of evenly spaced anchors with the same fingerprint on both sides.

    The fingerprinted ranges overlap, so the text there is periodic with that spacing. The flagged anchors' windows
    equal those of anchors near the start of the region, which stay in the sample and represent them when matching
    against other texts.
    """
    positions = anchors.places
    fingerprints = anchors.keys
    text_indices = anchors.owners
    gaps = np.where(
        run_starts(fingerprints, text_indices), 0, np.diff(positions, prepend=0)
    )
    run_offsets = np.flatnonzero(run_starts(gaps))
    run_lengths = np.diff(run_offsets, append=len(gaps))
    starts = np.repeat(positions[run_offsets], run_lengths)
    ends = np.repeat(positions[run_offsets + run_lengths - 1], run_lengths)
    return (
        (gaps > 0)
        & (positions - starts >= config.window)
        & (ends - positions >= config.window - config.name_length)
    )


def _to_arrow_table(text_ids: np.ndarray, **int_columns: np.ndarray) -> pa.Table:
    return pa.table(
        {"text_id": text_ids}
        | {name: values.astype(np.int32) for name, values in int_columns.items()}
    )
