"""Partition inventory, pruned reads and monthly backfills for the fact table partitioned by year and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse import schemas
from tillhouse.functions.dates import DateLike, months_in_range
from tillhouse.functions.money import line_revenue
from tillhouse.operators.joins import lookup
from tillhouse.operators.literals import literal_rows
from tillhouse.storage.table import Snapshot, Table, extract_data_folder


def read_months(table: Table, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Read the monthly partitions covering ``start_date`` to ``end_date``, without listing or opening any others."""
    return table.read(table.snapshot().within(months_in_range(start_date, end_date)))


def get_folder_sizes(table: Table, snapshot: Snapshot) -> DataFrame:
    """Return each data folder's partition values, ``file_count`` and ``total_bytes``. Files are listed, not read."""
    partition_types = {
        name: snapshot.schema[name].dataType for name in table.partition_by
    }
    if not snapshot.folders:
        size_types = {
            "folder": schemas.TEXT,
            "file_count": schemas.BIGINT,
            "total_bytes": schemas.BIGINT,
        }
        return literal_rows(
            table.spark, [], schemas.build_schema(**partition_types, **size_types)
        )
    return (
        table.spark.read.format("binaryFile")
        .schema(schemas.build_schema(schemas.FILE_LISTING, **partition_types))
        .load(table.paths(snapshot), basePath=table.folder)
        .groupBy(
            *partition_types,
            extract_data_folder(col("_metadata.file_path")).alias("folder"),
        )
        .agg(count("*").alias("file_count"), F.sum("length").alias("total_bytes"))
    )


def build_partition_inventory(table: Table) -> DataFrame:
    """Return each partition's row count, order ID range, revenue, file count and size in bytes."""
    snapshot = table.snapshot()
    return (
        table.read(snapshot)
        .unionByName(get_folder_sizes(table, snapshot), allowMissingColumns=True)
        .groupBy(*table.partition_by)
        .agg(
            count_if(isnull("folder")).alias("row_count"),
            F.min("order_id").alias("min_order_id"),
            F.max("order_id").alias("max_order_id"),
            *(
                F.sum(name).alias(name)
                for name in ("revenue", "file_count", "total_bytes")
            ),
        )
    )


def compare_partitions(table: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each partition's row counts in both snapshots, its totals in ``after``, and whether its files changed."""

    def read_with_flags(
        snapshot: Snapshot, *, in_before: bool, in_after: bool
    ) -> DataFrame:
        return table.read(snapshot).withColumns(
            {"was_in": lit(in_before), "is_in": lit(in_after)}
        )

    added = after.minus(before)
    return (
        read_with_flags(after.minus(added), in_before=True, in_after=True)
        .unionByName(read_with_flags(added, in_before=False, in_after=True))
        .unionByName(
            read_with_flags(before.minus(after), in_before=True, in_after=False),
            allowMissingColumns=True,
        )
        .groupBy(*table.partition_by)
        .agg(
            count_if("was_in").alias("rows_before"),
            count_if("is_in").alias("rows_after"),
            *(
                F.sum(when(col("is_in"), col(name))).alias(name)
                for name in ("quantity", "revenue")
            ),
            bool_or(col("was_in") != col("is_in")).alias("touched"),
        )
    )


def reprice_month(
    table: Table, year: int, month: int, products: DataFrame, catalogue: DataFrame
) -> None:
    """Recompute one month's revenue using catalogue prices, and overwrite only that partition.

    Facts whose product has no catalogue price keep their revenue. The rest have ``restated`` set to true;
    the column is added to the schema if missing, and reads as null where it was never set.
    """
    prices_df = lookup(
        products.select("product_key", "product_id"),
        catalogue.select("product_id", "unit_price"),
        ["product_id"],
    ).drop("product_id")

    def reprice_partition(base: Snapshot) -> Snapshot:
        old_partition = base.within([(year, month)])
        previously_restated = (
            col("restated") if "restated" in base.schema.names else None
        )
        repriced_df = lookup(
            table.read(old_partition), prices_df, ["product_key"]
        ).withColumns(
            {
                "revenue": coalesce(line_revenue(), "revenue"),
                "restated": when(isnotnull("unit_price"), True).otherwise(
                    previously_restated
                ),
            }
        )
        return base.minus(old_partition).plus(
            table.prepare(repriced_df.drop("unit_price"))
        )

    table.commit(reprice_partition)
