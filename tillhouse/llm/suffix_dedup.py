"""Remove long duplicated byte strings from a corpus using prefix doubling on a sparse suffix array.

Only suffixes that start at an anchor are ranked, about one in thirty. No repeats are missed, because all
occurrences of a long string have anchors at the same offsets (Kempa and Kociumaka, "String Synchronizing Sets",
2019). Each pass pairs a suffix's rank with the rank of the suffix 1, 2, 4, ... anchors ahead, then sorts and
reranks the pairs. A suffix is discarded once its rank is unique (Dementiev et al., "Better External Memory Suffix
Array Construction", 2008), and is finalized once another pass would exceed the length threshold. The exact
boundaries of each repeat are then found by comparing the bytes around the suffixes that still share a rank.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from tillhouse.llm.anchors import SamplingConfig, find_repeated_anchors, anchor_spacing
from tillhouse.llm.corpus import BLOCK_BYTES, stage_distinct_texts
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.frames import stash_columns, join_on_digest, workspace
from tillhouse.llm.repeats import (
    SPANS_TYPE,
    Tokenization,
    parts_outside_spans,
    find_repeated_spans,
)
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

MIN_REPEAT_BYTES = 200

_GRAM_BYTES = 8
_BYTE_TOKENIZATION = Tokenization(sequence=lambda data: data, cut=substring)


def remove_repeated_bytes(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated byte strings, adding ``removed_spans`` and ``kept_bytes``.

    A byte is removed if it is part of a string of ``length`` UTF-8 bytes that also occurs at any other position: in
    another row (including a duplicate row) or in the same text (including overlaps). Matches never cross text
    boundaries, and all occurrences are removed. ``removed_spans`` holds maximal runs as byte offsets, with a
    ``start`` and an exclusive ``end``. A span can end mid-character, so ``kept_bytes`` may not be valid UTF-8.

    A null text is treated as empty, ids are ignored, and empty input produces empty output. Other columns pass
    through unless they share a name with one of the two added columns.
    """
    if length < 3 * _GRAM_BYTES:
        raise ValueError(f"length must be at least {3 * _GRAM_BYTES}")
    working_df, restore_columns = stash_columns(docs, "text")
    sampling = SamplingConfig(
        length,
        anchor_spacing(length) + _GRAM_BYTES - 1,
        _GRAM_BYTES,
        lambda texts: (texts.octets(), texts.bounds),
    )
    with workspace(docs.sparkSession) as materialize:
        texts_df = stage_distinct_texts(working_df, block_bytes)
        anchors_df, known_repeats = find_repeated_anchors(texts_df, sampling)
        spans_df = materialize(
            find_repeated_spans(
                texts_df,
                run_prefix_doubling(anchors_df),
                known_repeats,
                _BYTE_TOKENIZATION,
                length,
            )
        )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    text_bytes = text_or_empty().cast("binary")
    # concat_ws only accepts string arrays. This is safe because neither it nor the casts validate the encoding.
    kept_bytes = concat_ws(
        "",
        parts_outside_spans(
            text_bytes, F.length(text_bytes), spans, _BYTE_TOKENIZATION
        ).cast("array<string>"),
    ).cast("binary")
    return restore_columns(
        join_on_digest(working_df, spans_df), removed_spans=spans, kept_bytes=kept_bytes
    )


def run_prefix_doubling(anchors_df: DataFrame) -> DataFrame:
    """Return the window ranges of suffixes that share a final rank, with ``group`` identifying that rank.

    An anchor's ``name`` is the initial rank of its suffix. Its ``depth`` is the length threshold, measured in anchors.
    """
    suffixes_df = anchors_df.withColumnRenamed("name", "rank")
    offset = 1
    finished_dfs = []
    while True:
        at_threshold_df = suffixes_df.filter(
            (col("depth") < 2 * offset) & (col("count") > 0)
        )
        group = xxhash64(lit(offset), "rank").alias("group")
        finished_dfs.append(at_threshold_df.select("text_id", "first", "count", group))
        if suffixes_df.filter(col("depth") >= 2 * offset).isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        suffixes_df = _rerank_pairs(_pair_ranks(suffixes_df, offset))
        offset = 2 * offset


def _pair_ranks(suffixes_df: DataFrame, offset: int) -> DataFrame:
    """Add the rank of the suffix ``offset`` anchors ahead, and the distance to it.

    If that suffix was already discarded as unique, the current one is also unique and is dropped.
    """
    text_window = Window.partitionBy("text_id").orderBy("number")
    lead_cols = {
        name: lead(name, offset).over(text_window)
        for name in ("number", "place", "rank")
    }
    paired_df = suffixes_df.withColumns(
        {
            "steps": lead_cols["number"] - col("number"),
            "gap": lead_cols["place"] - col("place"),
            "next_rank": lead_cols["rank"],
        }
    )
    return stage(
        paired_df.filter((col("steps") == offset) & (col("depth") >= 2 * offset)).drop(
            "steps"
        )
    )


def _rerank_pairs(paired_df: DataFrame) -> DataFrame:
    """Rank the pairs in sorted order and drop those that occur once. Equal pairs are aggregated before the sort."""
    pair_cols = ["rank", "gap", "next_rank"]
    repeated_df = (
        paired_df.groupBy(*pair_cols)
        .agg(count("*").alias("suffixes"))
        .filter("suffixes > 1")
    )
    ranks_df = stage(
        repeated_df.orderBy(*pair_cols).select(
            *pair_cols, monotonically_increasing_id().alias("new_rank")
        )
    )
    return stage(
        lookup(paired_df, ranks_df, pair_cols, "inner")
        .drop(*pair_cols)
        .withColumnRenamed("new_rank", "rank")
    )
