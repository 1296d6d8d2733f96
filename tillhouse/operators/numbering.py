"""Global row numbers and running totals, without shuffling the data into a single partition.

Rows are range-partitioned, sorted and staged, which fixes each row's partition and its position within it.
Per-partition subtotals then give each partition's starting offset.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.storage.staging import stage

# ``monotonically_increasing_id`` stores the row's position within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Prepend ``output_column`` with consecutive row numbers in ``order_by`` order, starting at ``after + 1``."""
    sorted_df = _stage_sorted_partitions(df, order_by)
    # The first task always writes a file, so a single file must be partition 0 and needs no preceding row counts.
    partition_sizes = (
        dict(sorted_df.groupBy("_block").count().collect())
        if len(sorted_df.inputFiles()) > 1
        else {}
    )
    return sorted_df.select(
        (_partition_offset(partition_sizes, after + 1) + col("_place")).alias(
            output_column
        ),
        *df.columns,
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_column: str
) -> DataFrame:
    """Add ``position`` in ``order_by`` order, and the ``running_total`` and ``grand_total`` of an integer column."""
    sorted_df = _stage_sorted_partitions(df, order_by)
    subtotals = (
        sorted_df.groupBy("_block").agg(count("*"), F.sum(amount_column)).collect()
    )
    partition_sizes = {partition_id: size for partition_id, size, _ in subtotals}
    partition_sums = {partition_id: total for partition_id, _, total in subtotals}
    cumulative_window = (
        Window.partitionBy("_block")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (_partition_offset(partition_sizes, 1) + col("_place")).alias("position"),
        (
            _partition_offset(partition_sums, 0)
            + F.sum(amount_column).over(cumulative_window)
        ).alias("running_total"),
        lit(sum(partition_sums.values())).cast("bigint").alias("grand_total"),
    )


def _stage_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    indexed_df = df.orderBy(*order_by).withColumns(
        {
            "_block": spark_partition_id(),
            "_place": monotonically_increasing_id().bitwiseAND(
                (1 << _ROW_OFFSET_BITS) - 1
            ),
        }
    )
    return stage(indexed_df)


def _partition_offset(subtotals: Mapping[int, int], start: int) -> Column:
    """Return ``start`` plus the subtotals of all partitions before the row's own."""
    preceding_subtotals = (
        subtotals.get(partition_id, 0)
        for partition_id in range(max(subtotals, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_subtotals, initial=start)
    )
    return expr(f"array({offsets_sql})[_block]")
