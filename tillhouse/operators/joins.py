"""Joins between a large, possibly skewed DataFrame and lookup tables with few rows per join key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, last, lit, struct, when

from tillhouse.functions.columns import named
from tillhouse.functions.compare import all_of, all_null_safe_equal
from tillhouse.operators.skew import (
    KeyCounts,
    count_keys,
    salt_buckets_from_counts,
    explode_salts,
    estimate_salt_buckets,
    assign_salt,
    row_hash,
)
from tillhouse.storage.staging import stage

# Assumed size of a value when choosing which keys to broadcast. The actual size is checked afterwards.
_ESTIMATED_BYTES_PER_VALUE = 16


class Lookup(NamedTuple):
    """An equi-join to ``table`` on same-named columns; ``how`` is inner, left, left_semi or left_anti.

    Set ``favourites`` on an inner or left join if a small share of the keys covers most rows, as with products.
    A large table's rows for those keys are then staged, so the result must be used within the current ``staging_scope``.
    """

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    favourites: bool = False

    @property
    def added_columns(self) -> list[str]:
        """The columns that the join adds to the left side."""
        is_filter_join = self.how in ("left_semi", "left_anti")
        return (
            []
            if is_filter_join
            else [name for name in self.table.columns if name not in self.on]
        )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(table)
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup table; see ``join_lookups``."""
    return join_lookups(
        rows, [Lookup(table, on, how, nulls_match)], skewed_like=skewed_like
    )


def join_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], *, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join ``rows`` to several lookup tables without sending all rows of a hot key to one task.

    Tables within the broadcast threshold are broadcast. For the others, one scan detects the hot keys;
    their rows are salted into task-sized buckets, and the matching lookup rows are replicated per
    bucket. Both strategies return the same rows, with the columns of ``rows`` followed by those of each
    table in the order given. If a large table sets ``favourites``, its most frequent keys are broadcast too
    and only the remaining rows are shuffled. The same key counts also determine that table's salt buckets.

    If ``skewed_like`` is given, hot keys are detected in it instead. Use it when ``rows`` is a stream
    or is expensive to recompute.
    """
    small_lookups, large_lookups = [], []
    for step in lookups:
        (small_lookups if fits_broadcast(step.table) else large_lookups).append(step)
    skew_source_df = rows if skewed_like is None else skewed_like
    key_counts = [
        (
            count_keys(skew_source_df, step.on)
            if _can_broadcast_hot_keys(skew_source_df, step)
            else None
        )
        for step in large_lookups
    ]
    estimates = iter(
        estimate_salt_buckets(
            skew_source_df,
            [
                step.on
                for step, counts in zip(large_lookups, key_counts)
                if counts is None
            ],
        )
    )
    bucket_counts = [
        next(estimates) if counts is None else salt_buckets_from_counts(counts)
        for counts in key_counts
    ]
    # Hashes do not compress, so only compute one for rows with a hot key.
    hot_conditions = [
        num_buckets > 1 for num_buckets in bucket_counts if num_buckets is not None
    ]
    joined_df = (
        rows.withColumn(
            "_dealt_by", when(reduce(or_, hot_conditions), row_hash(rows)).otherwise(0)
        )
        if hot_conditions
        else rows
    )
    joined_df = reduce(
        _join_lookup,
        (step._replace(table=broadcast(step.table)) for step in small_lookups),
        joined_df,
    )
    for step, num_buckets, counts in zip(
        large_lookups, bucket_counts, key_counts, strict=True
    ):
        joined_df = _skew_join(
            joined_df,
            step,
            num_buckets,
            None if counts is None else _get_hot_key_rows(counts.repeated, step),
        )
    columns = [
        *rows.columns,
        *(name for step in lookups for name in step.added_columns),
    ]
    return (
        joined_df
        if joined_df.columns == columns
        else joined_df.select(*map(named, columns))
    )


def null_safe_semi_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows with a null-safe key match in ``right_df``. Assumes ``rows`` has no hot keys."""
    return _join_lookup(
        rows, Lookup(right_df.select(*on).distinct(), on, "left_semi", nulls_match=True)
    )


def outside(rows: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Null-safe anti join: return the rows that ``null_safe_semi_join`` drops."""
    return _join_lookup(
        rows, Lookup(right_df.select(*on).distinct(), on, "left_anti", nulls_match=True)
    )


def null_safe_left_join(
    rows: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to ``right_df`` using null-safe equality. Assumes ``rows`` has no hot keys."""
    return _join_lookup(rows, Lookup(right_df, on, nulls_match=True))


def unseen(rows: DataFrame, existing_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return one row per ``on`` key that is in ``rows`` but not in ``existing_df``, using null-safe equality.

    The other columns of ``rows`` must be functionally dependent on ``on``. Both sides go through a single
    aggregation, so partial aggregation deduplicates hot keys before the shuffle.
    """
    existing_keys_df = prefilter_by_batch_keys(
        existing_df.select(*on), rows, on
    ).withColumn("_stored", lit(True))
    combined_df = rows.unionByName(existing_keys_df, allowMissingColumns=True)
    deduplicated_df = combined_df.groupBy(*on).agg(
        *(F.max(name).alias(name) for name in combined_df.columns if name not in on)
    )
    return deduplicated_df.filter(isnull("_stored")).select(*rows.columns)


def prefilter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``existing_df`` rows that have a null-safe key match in ``batch_df``.

    If the batch's keys can be broadcast and ``existing_df`` cannot, unmatched rows are dropped during
    the scan. This avoids shuffling a large table to compare it with a small batch.
    """
    batch_keys_df = batch_df.select(*on).distinct()
    if fits_broadcast(existing_df) or not fits_broadcast(batch_keys_df):
        return existing_df
    return _join_lookup(
        existing_df, Lookup(broadcast(batch_keys_df), on, "left_semi", nulls_match=True)
    )


def _join_lookup(rows: DataFrame, step: Lookup) -> DataFrame:
    aliases = {name: f"_table_{name}" for name in step.on}
    key_pairs = [(col(name), col(alias)) for name, alias in aliases.items()]
    condition = (
        all_null_safe_equal(key_pairs)
        if step.nulls_match
        else all_of(left == right for left, right in key_pairs)
    )
    return rows.join(step.table.withColumnsRenamed(aliases), condition, step.how).drop(
        *aliases.values()
    )


def _max_broadcast_rows(table: DataFrame) -> int:
    return _get_broadcast_threshold(table) // (
        _ESTIMATED_BYTES_PER_VALUE * len(table.columns)
    )


def _can_broadcast_hot_keys(rows: DataFrame, step: Lookup) -> bool:
    is_supported = step.how in ("inner", "left") and not rows.isStreaming
    return step.favourites and is_supported and _max_broadcast_rows(step.table) > 0


def _get_hot_key_rows(key_counts_df: DataFrame, step: Lookup) -> DataFrame | None:
    """Return the lookup rows for as many of the most frequent keys as fit in a broadcast, or None if none fit."""
    capacity = _max_broadcast_rows(step.table)
    min_frequency = None
    # Safe to collect: distinct frequencies sum to at most the row count n, so there are only O(sqrt(n)) of them.
    for frequency, num_keys in sorted(
        key_counts_df.groupBy("_uses").count().collect(), reverse=True
    ):
        if (capacity := capacity - num_keys) < 0:
            break
        min_frequency = frequency
    if min_frequency is None:
        return None
    hot_keys_df = stage(
        key_counts_df.filter(col("_uses") >= min_frequency).select(*step.on)
    )
    hot_lookup_df = stage(
        _join_lookup(
            step.table, Lookup(hot_keys_df, step.on, "left_semi", step.nulls_match)
        )
    )
    return hot_lookup_df if fits_broadcast(hot_lookup_df) else None


def _skew_join(
    rows: DataFrame,
    step: Lookup,
    num_buckets: Column | None,
    hot_lookup_df: DataFrame | None,
) -> DataFrame:
    if hot_lookup_df is None:
        return (
            _join_lookup(rows, step)
            if num_buckets is None
            else _salted_join(rows, step, num_buckets)
        )
    broadcast_step = step._replace(table=broadcast(hot_lookup_df), how="inner")
    unmatched_df = _join_lookup(rows, broadcast_step._replace(how="left_anti"))
    return _join_lookup(rows, broadcast_step).unionByName(
        _skew_join(unmatched_df, step, num_buckets, None)
    )


def _salted_join(rows: DataFrame, step: Lookup, num_buckets: Column) -> DataFrame:
    salted_df = rows.withColumn("_slice", assign_salt(num_buckets, col("_dealt_by")))
    replicated_df = step.table.withColumn("_slice", explode_salts(num_buckets))
    return _join_lookup(
        salted_df, step._replace(table=replicated_df, on=[*step.on, "_slice"])
    ).drop("_slice")


def as_of_join(
    rows: DataFrame,
    history_df: DataFrame,
    key: str,
    *,
    at: str,
    since: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its key's latest ``history_df`` record with ``since`` at or before ``at``.

    The history has one record per key and ``since``; a null ``since`` means "valid from the beginning".
    Rows that precede their key's first record get nulls. Both sides are unioned, sorted and
    forward-filled, so the cost is one shuffle however many records a key has. Hot keys are salted
    as in ``join_lookups``.
    """
    (estimated_buckets,) = estimate_salt_buckets(
        rows if skewed_like is None else skewed_like, [[key]]
    )
    num_buckets = lit(1) if estimated_buckets is None else estimated_buckets
    value_columns = [name for name in history_df.columns if name not in (key, since)]
    replicated_df = history_df.select(
        key,
        col(since).alias(at),
        struct(*value_columns).alias("_entry"),
        explode_salts(num_buckets).alias("_slice"),
    )
    salted_df = rows.withColumn("_slice", assign_salt(num_buckets, row_hash(rows)))
    forward_fill_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(at, isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_df.unionByName(replicated_df, allowMissingColumns=True)
        .withColumn(
            "_in_force", last("_entry", ignorenulls=True).over(forward_fill_window)
        )
        .filter(isnull("_entry"))
        .select(*map(named, rows.columns), "_in_force.*")
    )
