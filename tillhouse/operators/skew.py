"""Detect hot keys and salt them to distribute their rows across tasks.

Salting only affects where a row is processed. Results do not depend on which keys are treated as hot.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from tillhouse.functions.columns import named
from tillhouse.operators.figures import Figures
from tillhouse.storage.staging import stage

MIN_TASKS, MAX_TASKS = 64, 20_000

# Lower bound on the target rows per task, regardless of shuffle partition count. A key with fewer rows is never hot.
MIN_TASK_ROWS_SETTING = "spark.tillhouse.skew.minTaskRows"
MIN_TASK_ROWS = 2_000

# Enough counters to keep the frequency sketch's error below half the target rows per task.
_COUNTERS_PER_TASK = 8


class KeyCounts(NamedTuple):
    """Row counts for ``key``: ``repeated`` holds duplicated values and their ``_uses``; ``total`` counts all rows."""

    key: Sequence[str]
    repeated: DataFrame
    total: int


def get_shuffle_task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, clamped between ``MIN_TASKS`` and ``MAX_TASKS``."""
    return min(
        max(MIN_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))), MAX_TASKS
    )


def value_hash(df: DataFrame) -> Column:
    """Hash a row's values, excluding maps and variants, which Spark cannot hash."""
    hashable_columns = [
        column
        for field in df.schema
        for column in _flatten_hashable_fields(named(field.name), field.dataType)
    ]
    return F.hash(lit(0), *hashable_columns)


def row_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows evenly across salt buckets.

    It covers the row's values and its input partition id, so exact duplicates are distributed too. It
    is independent of row order, so a task retried after an executor loss routes every row the same way.
    """
    return F.hash(spark_partition_id(), value_hash(df))


def assign_salt(num_buckets: Column, hash_value: Column) -> Column:
    """Return a row's salt in ``[0, num_buckets)``, given its ``row_hash``."""
    return pmod(hash_value, num_buckets)


def explode_salts(num_buckets: Column) -> Column:
    """Replicate the row once for each salt in ``[0, num_buckets)``."""
    return explode(sequence(lit(0), num_buckets - 1))


def estimate_salt_buckets(
    df: DataFrame, keys: Sequence[Sequence[str]]
) -> list[Column | None]:
    """For each key, return an expression for the salt bucket count per value, or None if no value is hot.

    A value gets one bucket per task's worth of rows, so salting adds at most ``get_shuffle_task_count``
    extra buckets across all values. All keys are profiled in a single scan of their columns. A stream
    cannot be profiled in advance, so none of its keys are treated as hot.
    """
    if not keys or df.isStreaming:
        return [None] * len(keys)
    key_hashes = [_key_hash(df, key) for key in keys]
    total_rows, counts_per_key = _estimate_frequent_values(
        df, key_hashes, get_shuffle_task_count(df.sparkSession)
    )
    rows_per_task = _target_rows_per_task(df.sparkSession, total_rows)
    return [
        _salt_buckets_for_value(key_hash, counts, rows_per_task)
        for key_hash, counts in zip(key_hashes, counts_per_key, strict=True)
    ]


def count_keys(df: DataFrame, key: Sequence[str]) -> KeyCounts:
    """Count the rows per value of ``key`` and stage the counts of values that occur more than once."""
    metrics = Figures(total=F.sum("_uses"))
    counts_df = metrics.watch(df.groupBy(*key).agg(count("*").alias("_uses")))
    duplicate_keys_df = stage(counts_df.filter(col("_uses") > 1))
    return KeyCounts(key, duplicate_keys_df, metrics["total"] or 0)


def salt_buckets_from_counts(counts: KeyCounts) -> Column | None:
    """Like ``estimate_salt_buckets``, but use one key's precomputed counts instead of rescanning the data."""
    key_hash = _key_hash(counts.repeated, counts.key)
    rows_per_task = _target_rows_per_task(counts.repeated.sparkSession, counts.total)
    hot_keys_df = counts.repeated.filter(col("_uses") > rows_per_task).select(
        key_hash, "_uses"
    )
    return _salt_buckets_for_value(key_hash, dict(hot_keys_df.collect()), rows_per_task)


def _key_hash(df: DataFrame, key: Sequence[str]) -> Column:
    dtypes = dict(df.dtypes)
    # Cast so that both sides of a join hash identically, even if the other side's key has a narrower type.
    return xxhash64(*(col(name).try_cast(dtypes[name]) for name in key))


def _target_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    return max(
        int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(MIN_TASK_ROWS))),
        ceil(total_rows / get_shuffle_task_count(spark)),
    )


def _salt_buckets_for_value(
    key_hash: Column, row_counts: Mapping[int, int], rows_per_task: int
) -> Column | None:
    hashes_by_bucket_count = defaultdict(list)
    for hash_value, row_count in row_counts.items():
        if row_count > rows_per_task:
            hashes_by_bucket_count[ceil(row_count / rows_per_task)].append(hash_value)
    if not hashes_by_bucket_count:
        return None
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hashes_by_bucket_count.items()
        ),
        lit(1),
    )


def _estimate_frequent_values(
    df: DataFrame, columns: Sequence[Column], top_k: int
) -> tuple[int, list[dict[int, int]]]:
    """Return the row count and, per bigint column, approximate counts of values in over ``1 / top_k`` of the rows.

    Each task builds one frequency sketch per column. The sketches are merged in groups, because a large
    scan produces too many for a single task to merge.
    """
    sketch_args = lit(top_k), lit(top_k * _COUNTERS_PER_TASK)
    sketches = [
        call_function("approx_top_k", column, *sketch_args) for column in columns
    ]
    # Encode the row count as an extra single-entry sketch so that the same aggregation computes it.
    row_count_sketch = array(
        struct(lit(0).cast("bigint").alias("item"), count("*").alias("count"))
    )
    top_entries = (
        df.withColumn("_group", spark_partition_id() % top_k)
        .groupBy("_group")
        .agg(array(*sketches, row_count_sketch).alias("sketches"))
        .select(posexplode("sketches").alias("place", "entries"))
        .select("place", inline("entries"))
        .groupBy("place", "item")
        .agg(F.sum("count").alias("size"))
        .orderBy(desc("size"))
        .take(top_k * len(columns) + 1)
    )
    total_rows = sum(entry.size for entry in top_entries if entry.place == len(columns))
    return total_rows, [
        {entry.item: entry.size for entry in top_entries if entry.place == index}
        for index in range(len(columns))
    ]


def _flatten_hashable_fields(column: Column, data_type: DataType) -> list[Column]:
    if is_hashable(data_type):
        return [column]
    if not isinstance(data_type, StructType):
        return []
    return [
        nested
        for field in data_type
        for nested in _flatten_hashable_fields(column[field.name], field.dataType)
    ]


def is_hashable(data_type: DataType) -> bool:
    """Return whether Spark can hash and compare values of this type."""
    if isinstance(data_type, StructType):
        return all(is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_hashable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
