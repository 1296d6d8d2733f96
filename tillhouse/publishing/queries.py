"""Entry points that publish the star schema stored in a data directory.

Jobs write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.maintenance.journal import BATCH_PRECEDENCE, iter_batches
from tillhouse.modelling.star import read_star
from tillhouse.operators.upsert import merge_on_read
from tillhouse.publishing.catalog import RemoteWarehouse
from tillhouse.publishing.export import (
    compute_control_totals,
    export_tables,
    read_export,
)
from tillhouse.publishing.plain import PlainParquetTable
from tillhouse.sources.inputs import read_input
from tillhouse.storage.staging import new_staging_path


def warehouse_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four stored tables as CSV with a manifest, read them back and return their control totals."""
    table_names = (
        "stored_facts",
        "stored_products",
        "stored_customers",
        "stored_dates",
    )
    export_dir = output_dir or new_staging_path(spark, "export")
    export_tables(
        spark,
        {name: read_input(spark, data_dir, name) for name in table_names},
        export_dir,
    )
    return compute_control_totals(read_export(spark, export_dir))


def plain_parquet_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facts as plain Parquet, republish twice with all batches upserted, and read the result by path."""
    star = read_star(spark, data_dir)
    upserted_facts = merge_on_read(
        star.facts,
        read_input(spark, data_dir, "fact_batches"),
        ["order_id"],
        BATCH_PRECEDENCE,
    )
    upserted_by_month = replace(star, facts=upserted_facts).facts_by_month()
    table = PlainParquetTable(spark, output_dir or new_staging_path(spark, "published"))
    table.publish(star.facts_by_month())
    table.publish(upserted_by_month)
    return table.publish(upserted_by_month)


def cloud_warehouse_publish(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Publish the stored star schema and then each fact batch to ``namespace``, and return the published facts.

    If no namespace is given, do a trial run against a new namespace in the session catalog.
    """
    if namespace is None:
        namespace = f"publish_trial_{uuid4().hex}"
        spark.sql(
            f"CREATE NAMESPACE {namespace} LOCATION :folder",
            {"folder": new_staging_path(spark, "publish-trial")},
        )
    warehouse = RemoteWarehouse(spark, namespace)
    warehouse.publish_star("stored star", read_star(spark, data_dir))
    warehouse.create_views()
    for load_date, batch in iter_batches(read_input(spark, data_dir, "fact_batches")):
        warehouse.publish_batch(f"batch {load_date}", batch)
    return spark.table(f"{namespace}.fact_sales")
