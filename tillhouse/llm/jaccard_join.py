"""Cluster near duplicates with an exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: the first common shingles of two similar sets fall within a short prefix of each.
Small sets enumerate the two-element subsets of their prefix, which are highly selective. Large sets would have too
many subsets, so they scan the inverted lists of single shingles. The size boundary between the two minimizes the
estimated cost (Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", 2018).

Clustering avoids comparing all pairs on an inverted list. Each set is first compared with the list's representative,
its most typical set, which connects a cluster of any size with one comparison per member. If the representative was
a poor choice, a few more sets are sampled. Only sets that remain in different components are then compared
pairwise. No edge that would merge two components is missed.
"""

from fractions import Fraction
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import BLOCK_BYTES, stage_distinct_texts
from tillhouse.llm.expressions import index_range, text_digest
from tillhouse.llm.frames import stash_columns, join_on_digest, workspace
from tillhouse.llm.shingles import build_shingle_sets
from tillhouse.operators.graph import find_connected_components
from tillhouse.operators.joins import Lookup, lookup, join_lookups
from tillhouse.operators.skew import value_hash
from tillhouse.operators.winners import top_n_per_group
from tillhouse.storage.staging import stage

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Building and shuffling a subset costs about as much as scanning this many entries of an inverted list.
SUBSET_COST = 4

# While postings average more candidates than this, compare them with a sample of this many sets per list first.
SAMPLED_SETS = 16


def group_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    Two rows are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle is
    ``words`` consecutive words with ASCII letters lowercased, or all words of a shorter text. A text that is null or
    has no words has an empty set and matches nothing, not even its exact duplicates.

    Each row is evaluated on its own text, even if its id is duplicated. Null ids are ignored when taking the minimum,
    so ``component_id`` is null only if every id in the component is null. Empty input gives empty output. Other
    columns pass through unless an added column has the same name.
    """
    working_df, restore_columns = stash_columns(docs, "doc_id", "text")
    clustered_df = join_on_digest(
        working_df, _find_components(working_df, words, threshold, block_bytes)
    )
    component_id = when(col("size") > 0, col("smallest_id")).otherwise(col("doc_id"))
    return restore_columns(
        clustered_df, n_shingles=col("size"), component_id=component_id
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each component of ``group_near_duplicates``.

    Ties between rows that share this id, or in a component with only null ids, are broken by a hash of the values.
    Rows with no words are singleton components and are all kept.
    """
    working_df, restore_columns = stash_columns(docs, "doc_id", "text")
    clustered_df = join_on_digest(
        working_df, _find_components(working_df, words, threshold, BLOCK_BYTES)
    )
    is_empty = col("size") == 0
    retained_df = clustered_df.filter(
        is_empty | col("doc_id").eqNullSafe(col("smallest_id"))
    )
    if working_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return restore_columns(retained_df)
    # Only rows with duplicate ids can tie, and breaking ties requires another shuffle of the texts.
    deduplicated_df = top_n_per_group(
        retained_df.filter(~is_empty),
        ["component"],
        ["digest", value_hash(working_df)],
        1,
    )
    return restore_columns(
        retained_df.filter(is_empty).unionByName(deduplicated_df.drop("position"))
    )


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` once for each pair of distinct texts that meets ``threshold``.

    Each text is identified by the smallest id among its exact duplicates, or null if none has an id. The output is
    quadratic in cluster size, so unless you need every pair, use ``group_near_duplicates``, which never materializes it.
    """
    exact_threshold = _validate_threshold(words, threshold)
    with workspace(docs.sparkSession) as stage_result:
        texts = stage_distinct_texts(docs)
        sets = build_shingle_sets(texts, words, exact_threshold).filter(
            F.size("shared") > 0
        )
        postings = _build_postings(sets, exact_threshold)
        candidates = lookup(
            postings,
            postings.select("signature", _other_struct()),
            ["signature"],
            "inner",
        )
        edges = _verified(
            candidates.filter("text_id < other.text_id"), sets, exact_threshold
        ).toDF("one", "two", "similarity")
        doc_ids = stage(_with_smallest_id(texts, docs).select("text_id", "doc_id"))
        doc_pairs = join_lookups(
            edges,
            [
                Lookup(doc_ids.toDF(side, f"{side}_id"), [side])
                for side in ("one", "two")
            ],
        )
        sorted_ids = sort_array(array("one_id", "two_id"))
        return stage_result(
            doc_pairs.select(
                sorted_ids[0].alias("doc_id"),
                sorted_ids[1].alias("other_id"),
                "similarity",
            )
        )


def cluster_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Map each ``text_id`` from ``build_shingle_sets`` that is connected to a smaller id to the smallest, as ``component``."""
    sets = sets.filter(F.size("shared") > 0)
    initial_candidates = _with_representative_set(
        _build_postings(sets, threshold), threshold
    )
    components = _label_components(_verified(initial_candidates, sets, threshold))
    postings = initial_candidates.drop("other")
    prev_num_pairs = inf
    for iteration in count():
        postings, num_postings, num_pairs = _multi_component_postings(
            postings, components
        )
        if num_pairs <= SAMPLED_SETS * num_postings or num_pairs > prev_num_pairs / 2:
            break
        sampled_postings = top_n_per_group(
            postings, ["signature"], [xxhash64(lit(iteration), "text_id")], SAMPLED_SETS
        )
        candidates = lookup(
            postings,
            sampled_postings.select("signature", _other_struct()),
            ["signature"],
            "inner",
        )
        components = _merge_components(
            components, _verified(candidates, sets, threshold)
        )
        prev_num_pairs = num_pairs
    # Probe only with sets outside each list's largest component, so that component is never joined with itself.
    probes = postings.filter("component != largest").select(
        "signature", _other_struct(), col("component").alias("its")
    )
    candidates = lookup(postings, probes, ["signature"], "inner").filter(
        "component = largest OR component < its"
    )
    return _merge_components(components, _verified(candidates, sets, threshold))


def choose_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Choose the power-of-two set size at which switching to inverted list scans minimizes the total estimated cost.

    Subsets have inverted lists too. Their lengths are estimated from one sample per set, its first subset. This
    distinguishes sets that only share common phrases, which subsets separate, from near duplicates, which also share
    their subsets.
    """
    prefix_length = _max_missing_shingles(threshold) + 2.0
    savings_by_subset = sets.groupBy(
        length(F.bin("size")).alias("bits"), xxhash64(F.slice("shared", 1, 2))
    ).agg(
        (
            F.sum("list_cost")
            - F.sum(prefix_length * (prefix_length - 1) / 2)
            * (SUBSET_COST + F.count("*"))
        ).alias("saving")
    )
    cumulative_saving = 0.0
    savings_by_boundary = {1: 0.0}
    for size_bits, size_class_saving in sorted(
        savings_by_subset.groupBy("bits").sum("saving").collect()
    ):
        cumulative_saving += size_class_saving
        savings_by_boundary[1 << size_bits] = cumulative_saving
    return max(savings_by_boundary, key=savings_by_boundary.get)


def _find_components(
    docs: DataFrame, words: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each ``digest`` with its set ``size``, ``component``, and the component's ``smallest_id`` and ``members``."""
    exact_threshold = _validate_threshold(words, threshold)
    with workspace(docs.sparkSession) as stage_result:
        texts = stage_distinct_texts(docs, block_bytes)
        sets = build_shingle_sets(texts, words, exact_threshold)
        labelled_texts = stage(
            _with_smallest_id(texts, docs)
            .join(sets.select("text_id", "size"), "text_id")
            .join(cluster_similar_sets(sets, exact_threshold), "text_id", "left")
            .withColumn("component", coalesce("component", "text_id"))
        )
        component_stats = labelled_texts.groupBy("component").agg(
            F.min("doc_id").alias("smallest_id"), F.sum("copies").alias("members")
        )
        return stage_result(
            lookup(
                labelled_texts.select("digest", "size", "component"),
                component_stats,
                ["component"],
            )
        )


def _validate_threshold(words: int, threshold: float) -> Fraction:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    return Fraction(threshold).limit_denominator(10_000)


def _with_smallest_id(texts: DataFrame, docs: DataFrame) -> DataFrame:
    min_ids = docs.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return texts.select("text_id", "digest", "copies").join(min_ids, "digest")


def _build_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build the inverted index, with one posting per set and ``signature``.

    ``reach`` is the maximum overlap if the signature holds a pair's first common shingles. A small set is also added
    to the single-shingle lists if it is big enough to match a large set, but with ``scans`` set to false. A set that
    can match on just one common shingle cannot rely on subsets, so it scans like a large set.
    """
    size = col("size")
    shared = col("shared")
    max_missing = _max_missing_shingles(threshold)
    boundary = choose_boundary(sets, threshold)
    empty_array = array()

    def build_posting(
        signature: Column, max_overlap: Column, scans_lists: Column
    ) -> Column:
        return struct(
            signature.alias("signature"),
            max_overlap.alias("reach"),
            scans_lists.alias("scans"),
        )

    def build_subsets_ending_at(last: Column) -> Column:
        def build_subset_posting(first: Column) -> Column:
            return build_posting(
                xxhash64(shared[first], shared[last]),
                F.size(shared) - last + 1,
                lit(True),
            )

        return transform(index_range(last), build_subset_posting)

    scans_lists = (size >= boundary) | (
        size * threshold.numerator <= threshold.denominator
    )
    shingle_postings = transform(
        index_range(max_missing + 1),
        lambda index: build_posting(shared[index], F.size(shared) - index, scans_lists),
    )
    subset_postings = flatten(
        transform(
            index_range(least(max_missing + 2, F.size(shared))), build_subsets_ending_at
        )
    )
    needs_shingle_postings = scans_lists | (
        size * threshold.denominator >= boundary * threshold.numerator
    )
    postings = concat(
        when(needs_shingle_postings, shingle_postings).otherwise(empty_array),
        when(size < boundary, subset_postings).otherwise(empty_array),
    )
    return stage(
        sets.select(
            "text_id",
            "size",
            (1 - F.size(shared) / size).alias("oddity"),
            inline(postings),
        )
    )


def _other_struct() -> Column:
    return struct("oddity", "text_id", "size", "reach", "scans").alias("other")


def _with_representative_set(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings that could match a set on their list, and add the list's lowest-``oddity`` set as ``other``."""
    list_stats = postings.groupBy("signature").agg(
        F.min(_other_struct()).alias("other"),
        F.min("size").alias("least"),
        F.count("*").alias("length"),
    )
    candidates = lookup(
        postings,
        stage(list_stats.filter("length > 1").drop("length")),
        ["signature"],
        "inner",
    )
    return stage(
        candidates.filter(
            _meets_threshold(col("reach"), col("size") + col("least"), threshold)
        ).drop("least")
    )


def _multi_component_postings(
    postings: DataFrame, components: DataFrame
) -> tuple[DataFrame, float, float]:
    """Return the postings of lists that span multiple components, with their ``component`` and the list's ``largest``.

    Also return the number of these postings, and the number of candidate pairs they form with the postings outside
    their list's largest component.
    """
    postings = postings.drop("component", "largest")
    labelled_postings = postings.join(components, "text_id", "left").withColumn(
        "component", coalesce("component", "text_id")
    )
    list_length = F.sum("count").cast("double")
    num_outside_largest = F.sum("count") - F.max("count")
    mixed_lists = stage(
        labelled_postings.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            max_by("component", "count").alias("largest"),
            list_length.alias("length"),
            num_outside_largest.alias("outside"),
        )
        .filter("outside > 0")
    )
    num_postings, num_pairs = mixed_lists.agg(
        F.sum("length"), F.sum(col("length") * col("outside"))
    ).first()
    mixed_postings = lookup(
        labelled_postings,
        mixed_lists.select("signature", "largest"),
        ["signature"],
        "inner",
        skewed_like=postings,
    )
    return stage(mixed_postings), num_postings or 0, num_pairs or 0


def _verified(meetings: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs and return the ids and similarity of those that meet ``threshold``.

    Each row of ``meetings`` is a candidate pair: a posting and an ``other`` posting from the same inverted list.
    """
    text_id, other = col("text_id"), col("other")
    size_sum = col("size") + other["size"]
    candidate_pairs = stage(
        meetings.filter((text_id != other["text_id"]) & (col("scans") | other["scans"]))
        .filter(_meets_threshold(least("reach", other["reach"]), size_sum, threshold))
        .select(text_id, other["text_id"].alias("other_id"), size_sum.alias("sizes"))
        .distinct()
    )
    shingles = sets.select("text_id", "shared")
    lookups = [
        Lookup(shingles, ["text_id"], "inner"),
        Lookup(shingles.toDF("other_id", "other_shared"), ["other_id"], "inner"),
    ]
    overlap = F.size(array_intersect("shared", "other_shared"))
    verified_pairs = join_lookups(candidate_pairs, lookups).filter(
        _meets_threshold(overlap, col("sizes"), threshold)
    )
    return stage(
        verified_pairs.select(
            "text_id",
            "other_id",
            (overlap / (col("sizes") - overlap)).alias("similarity"),
        )
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return find_connected_components(edges.drop("similarity")).toDF(
        "text_id", "component"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        components
        if edges.isEmpty()
        else _label_components(edges.drop("similarity").union(components))
    )


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shared shingles that a similar set can lack."""
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    return (F.size("shared") - min_overlap).cast("int")


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    """Check whether two sets with combined size ``size_sum`` and ``overlap`` common shingles meet the Jaccard threshold."""
    return (
        overlap.cast("bigint") * threshold.denominator
        >= (size_sum - overlap) * threshold.numerator
    )
