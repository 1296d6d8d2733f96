"""Verify candidate repeats against their source texts and merge the repeated windows into spans."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillhouse.llm.expressions import let
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Groups with up to this many distinct slices are compared in a single task. Larger groups are shuffled by window.
GROUP_PIECES_PER_TASK = 256


class Tokenization(NamedTuple):
    """``sequence`` converts a text's bytes to tokens, and ``cut`` slices them by 1-based start and length."""

    sequence: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]


def find_repeated_spans(
    texts: DataFrame,
    candidates: DataFrame,
    known_repeats: DataFrame,
    tokenization: Tokenization,
    window_size: int,
) -> DataFrame:
    """Return the ``digest`` of each text with repeated windows, and the maximal ``spans`` those windows cover.

    Each row of ``candidates`` and ``known_repeats`` is a range of ``count`` windows starting at ``first`` in text
    ``text_id``. Known repeats are not verified. Candidates also have a ``group``, and equal windows must share one.
    If a candidate's text slice occurs more than once in its group, all of its windows repeat. Windows are compared
    individually only in groups with a unique slice, which is where repeats begin or end. Both comparisons use
    64-bit hashes within the group.
    """
    distinct_slices = stage(
        _with_text_slices(texts, candidates, tokenization, window_size)
        .groupBy("group", "count", xxhash64("piece").alias("hash"))
        .agg(
            count("*").alias("copies"),
            F.min("text_id").alias("text_id"),
            min_by("first", "text_id").alias("first"),
        )
        .drop("hash")
    )
    unresolved_groups = stage(
        distinct_slices.groupBy("group")
        .agg(
            F.min("copies").alias("fewest"),
            (count("*") > GROUP_PIECES_PER_TASK).alias("is_large"),
        )
        .filter("fewest = 1")
        .drop("fewest")
    )
    slices = stage(
        _with_text_slices(
            texts,
            lookup(distinct_slices, unresolved_groups, ["group"], "inner"),
            tokenization,
            window_size,
        )
    )
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_groups = slices.filter("NOT is_large").repartition(num_partitions, "group")
    large_groups = slices.filter("is_large")
    unique_windows = _find_unique_windows(
        small_groups, tokenization, window_size
    ).unionByName(_find_unique_windows(large_groups, tokenization, window_size))

    range_events = known_repeats.unionByName(candidates.drop("group")).selectExpr(
        "text_id", "first AS up", "first + count AS down"
    )
    exclusion_events = unique_windows.selectExpr(
        "text_id", "start + 1 AS up", "start AS down"
    )
    spans = (
        range_events.unionByName(exclusion_events)
        .groupBy("text_id")
        .agg(collect_list("up").alias("ups"), collect_list("down").alias("downs"))
        .select("text_id", _covered_spans(window_size)("ups", "downs").alias("spans"))
    )
    return texts.select("text_id", "digest").join(spans, "text_id").drop("text_id")


def parts_outside_spans(
    sequence: Column, length: Column, spans: Column, tokenization: Tokenization
) -> Column:
    """Return an array of the slices of ``sequence`` before, between and after ``spans``."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return let(
        sequence,
        lambda tokens: zip_with(
            starts,
            ends,
            lambda start, end: tokenization.cut(tokens, start + 1, end - start),
        ),
    )


def _with_text_slices(
    texts: DataFrame, ranges: DataFrame, tokenization: Tokenization, window_size: int
) -> DataFrame:
    """Add ``piece``, the text slice covered by each window range. Ranges are grouped so each text is joined once."""
    ranges_by_text = ranges.groupBy("text_id").agg(
        collect_list(struct(*ranges.drop("text_id").columns)).alias("ranges")
    )

    def extract_slices(sequence: Column) -> Column:
        def with_slice(row: Column) -> Column:
            return row.withField(
                "piece",
                tokenization.cut(
                    sequence, row["first"] + 1, row["count"] + window_size - 1
                ),
            )

        return transform("ranges", with_slice)

    joined = texts.select("text_id", "text").join(
        ranges_by_text.hint("shuffle_hash"), "text_id"
    )
    return joined.select(
        "text_id", inline(let(tokenization.sequence(col("text")), extract_slices))
    )


def _find_unique_windows(
    slices: DataFrame, tokenization: Tokenization, window_size: int
) -> DataFrame:
    """Return the windows that occur once in their group. The aggregation keeps their positions, avoiding a join."""
    offset = col("offset")
    return (
        slices.withColumn("offset", explode(F.sequence(lit(0), col("count") - 1)))
        .groupBy(
            "group",
            xxhash64(tokenization.cut(col("piece"), offset + 1, lit(window_size))),
        )
        .agg(
            F.sum("copies").alias("copies"),
            F.min("text_id").alias("text_id"),
            F.min(col("first") + offset).alias("start"),
        )
        .filter("copies = 1")
        .select("text_id", "start")
    )


def _covered_spans(window_size: int) -> Callable[..., Column]:
    """Build a UDF that turns sweep-line events (positions where coverage changes by +1 or -1) into merged spans."""

    def merge_spans(
        increments: np.ndarray, decrements: np.ndarray
    ) -> list[tuple[int, int]]:
        # Once both are sorted, coverage is positive from the n-th increment to the n-th decrement, if that is later.
        increments = np.sort(increments)
        decrements = np.sort(decrements)
        starts = increments[increments < decrements]
        ends = decrements[increments < decrements] + window_size - 1
        has_gap = starts[1:] > ends[:-1]
        merged_starts = np.append(starts[:1], starts[1:][has_gap])
        merged_ends = np.append(ends[:-1][has_gap], ends[-1:])
        return list(zip(merged_starts.tolist(), merged_ends.tolist(), strict=True))

    @arrow_udf(SPANS_TYPE)
    def covered_spans(increments: pa.Array, decrements: pa.Array) -> pa.Array:
        spans = [
            merge_spans(inc.values.to_numpy(), dec.values.to_numpy())
            for inc, dec in zip(increments, decrements, strict=True)
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    return covered_spans
