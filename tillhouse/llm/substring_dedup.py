"""Remove long duplicated word sequences from a corpus using a compacted de Bruijn graph.

The graph's edges are the word k-mers that start at an anchor; consecutive k-mers overlap (the sparse graph of
Ekim, Berger and Chikhi, "Minimizer-space de Bruijn Graphs", 2021). Edges that occur only once are dropped, and the
remaining nonbranching paths are compacted with joins. A text that enters such a path follows it to the end, so
every path is a repeated span. Each span is mapped back to its source position and verified against the original
words, along with the windows that cross its boundaries.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.anchors import SamplingConfig, find_repeated_anchors, anchor_spacing
from tillhouse.llm.corpus import BLOCK_BYTES, stage_distinct_texts
from tillhouse.llm.expressions import text_or_empty, split_words
from tillhouse.llm.frames import stash_columns, join_on_digest, workspace
from tillhouse.llm.kernels import Texts, Words
from tillhouse.llm.repeats import (
    SPANS_TYPE,
    Tokenization,
    parts_outside_spans,
    find_repeated_spans,
)
from tillhouse.operators.graph import resolve_chains
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

MIN_REPEAT_WORDS = 35

_WORD_TOKENIZATION = Tokenization(
    sequence=lambda data: split_words(data.cast("string")), cut=F.slice
)


def remove_repeated_words(
    docs: DataFrame, window: int = MIN_REPEAT_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated word sequences, adding ``n_words``, ``removed_spans`` and ``kept_text``.

    A word is removed if it is part of ``window`` consecutive words that also occur at any other position: in
    another row (including a duplicate row) or in the same text (including overlaps). All occurrences are removed.
    Words are compared exactly, whitespace between them is ignored, and the remaining words are joined with single
    spaces. ``removed_spans`` holds maximal runs as word offsets, with a ``start`` and an exclusive ``end``.

    A null text has no words, ids are ignored, and empty input produces empty output. Other columns pass through
    unless they share a name with one of the three added columns.
    """
    if window < 2:
        raise ValueError("a window must have at least two words")
    working_df, restore_columns = stash_columns(docs, "text")
    # Use the largest k for which a window always contains its anchor's entire k-mer.
    sampling = SamplingConfig(
        window, window - anchor_spacing(window) + 1, 1, _hash_words
    )
    with workspace(docs.sparkSession) as materialize:
        texts_df = stage_distinct_texts(working_df, block_bytes)
        anchors_df, known_repeats = find_repeated_anchors(texts_df, sampling)
        occurrences_df = anchors_df.drop("depth").withColumnRenamed("name", "edge")
        candidates_df = _candidate_ranges(
            occurrences_df, compact_paths(occurrences_df), sampling
        )
        spans_df = materialize(
            find_repeated_spans(
                texts_df, candidates_df, known_repeats, _WORD_TOKENIZATION, window
            )
        )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    words = col("words")
    return restore_columns(
        join_on_digest(working_df, spans_df).withColumn(
            "words", split_words(text_or_empty())
        ),
        n_words=size(words).cast("bigint"),
        removed_spans=spans,
        kept_text=concat_ws(
            " ",
            flatten(parts_outside_spans(words, size(words), spans, _WORD_TOKENIZATION)),
        ),
    )


def compact_paths(occurrences_df: DataFrame) -> DataFrame:
    """Map each ``edge`` that continues a nonbranching path to the first edge (``path``) and its distance (``hops``).

    An edge continues another if the two always occur together, the same number of words apart. These links are
    resolved by pointer jumping, so the number of joins is logarithmic in the length of the longest path.
    """
    text_window = Window.partitionBy("text_id").orderBy("number")
    is_adjacent = lag("number").over(text_window) == col("number") - 1
    prev_edge = when(is_adjacent, lag("edge").over(text_window))
    gap = col("place") - lag("place").over(text_window)
    has_unique_predecessor = expr(
        "count(before) = count(*) AND min(before) = max(before) AND min(gap) = max(gap)"
    )
    edges_df = stage(
        occurrences_df.select("edge", prev_edge.alias("before"), gap.alias("gap"))
        .groupBy("edge")
        .agg(
            count("*").alias("uses"),
            when(has_unique_predecessor, F.min("before")).alias("before"),
        )
    )
    # If an edge always follows a predecessor with the same occurrence count, that predecessor has no other successor.
    predecessors_df = edges_df.select(col("edge").alias("before"), "uses")
    links_df = lookup(
        edges_df.filter(isnotnull("before")),
        predecessors_df,
        ["before", "uses"],
        "left_semi",
    )
    return resolve_chains(
        stage(links_df.selectExpr("edge AS node", "before AS target"))
    ).toDF("edge", "path", "hops")


def _candidate_ranges(
    occurrences_df: DataFrame, paths_df: DataFrame, sampling: SamplingConfig
) -> DataFrame:
    """Return the window ranges to verify: one per path traversal, plus one per edge whose windows extend past it."""
    position = col("place")
    begin = col("begin")
    end = col("end")
    traversal_window = Window.partitionBy(
        "text_id", col("number") - coalesce("hops", lit(0))
    )
    with_bounds_df = lookup(occurrences_df, paths_df, ["edge"]).withColumns(
        {
            "begin": F.min(position).over(traversal_window),
            "end": F.max(position).over(traversal_window) + sampling.name_length,
        }
    )
    n_inner_windows = end - begin - sampling.window + 1
    # Rehash so that a path's group differs from the group of its first edge.
    path_range = struct(
        xxhash64("edge").alias("group"),
        begin.alias("first"),
        n_inner_windows.alias("count"),
    )
    edge_range = struct(col("edge").alias("group"), "first", "count")
    is_near_boundary = (position - anchor_spacing(sampling.window) + 1 < begin) | (
        position + sampling.window > end
    )
    ranges = array(when(isnull("path"), path_range), when(is_near_boundary, edge_range))
    return stage(
        with_bounds_df.select("text_id", inline(ranges)).filter(col("count") > 0)
    )


def _hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts)
    return words.hashes, words.bounds
