"""Incrementally maintain aggregates of a merge-on-read table, at a cost proportional to its changes."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tillhouse.maintenance.corrections import MergeOnReadTable
from tillhouse.storage.table import Snapshot, Table


def signed_revenue_columns(revenue: Column, name: str) -> list[Column]:
    """Return a row's contributions to the total ``name`` and the ``priced_orders`` count, weighted by its ``sign``."""
    sign = col("sign")
    return [
        (sign * revenue).alias(name),
        when(revenue.isNotNull(), sign).otherwise(0).alias("priced_orders"),
    ]


def refresh_totals(
    totals: Table,
    source: MergeOnReadTable,
    entries: Callable[[DataFrame], DataFrame],
    revenue: str,
    epoch: int = 0,
) -> None:
    """Refresh ``totals`` with the per-group sums of ``entries`` applied to all rows of ``source``.

    ``entries`` receives rows with a ``sign`` column. It returns the grouping column, followed by counts and the
    ``signed_revenue_columns`` named ``revenue``. Groups whose counts are all zero are dropped, and revenue is null
    for groups with no priced orders. Only added or removed rows are read, unless source files were rewritten or
    ``epoch`` has changed.
    """

    def refresh_snapshot(base: Snapshot) -> Snapshot:
        source_snapshot = source.snapshot()
        last_processed_version = base.properties.get("source_version", 0)
        checkpoint = {"source_version": source_snapshot.version, "epoch": epoch}
        changes_df = None
        if base.properties.get("epoch") == epoch:
            if last_processed_version >= source_snapshot.properties.get("changed", 0):
                return base.noting(**checkpoint)
            if not source_snapshot.properties.get("pending") or _all_finite(
                totals.read(base), revenue
            ):
                changes_df = source.changes(
                    source.snapshot(last_processed_version), source_snapshot
                )
        if changes_df is None:
            contributions_df = entries(
                source.read(source_snapshot).withColumn("sign", lit(1))
            )
        else:
            contributions_df = entries(changes_df).unionByName(totals.read(base))
        return replace(
            totals.write_files(_sum_totals(contributions_df, revenue)),
            properties=checkpoint,
        )

    totals.commit(refresh_snapshot)


def _all_finite(totals: DataFrame, revenue: str) -> bool:
    """Check that no revenue total is infinite or NaN, since values cannot be retracted from such a sum."""
    return totals.filter(F.abs(revenue) >= float("inf")).isEmpty()


def _sum_totals(contributions_df: DataFrame, revenue: str) -> DataFrame:
    group_col, *measure_cols = contributions_df.columns
    return (
        contributions_df.groupBy(group_col)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .filter(greatest(*(name for name in measure_cols if name != revenue)) > 0)
        .withColumn(revenue, when(col("priced_orders") > 0, col(revenue)))
    )
