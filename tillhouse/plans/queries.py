"""Jobs that load a data directory into a warehouse, plus restart and rerun simulations.

Jobs write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateLike, arrival_date, as_date
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.modelling.star import MEASURES, SALE_COLUMNS, read_star
from tillhouse.plans.csv_loads import load_csv_files, rebuild_from_csv
from tillhouse.plans.daily import DailyRun
from tillhouse.plans.gated import load_with_quality_gate, release_batches
from tillhouse.plans.incremental import FEED_POLICY, load_new_orders
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.metrics import ALERT_THRESHOLD
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.line_archive import unpack_files
from tillhouse.storage.mark import HighWaterMark
from tillhouse.storage.staging import new_staging_path, stage


def csv_to_revenue_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: load order and product CSV files into a star schema and return revenue by category."""
    return load_csv_files(
        spark,
        _restore_csv_folder(spark, data_dir),
        output_dir or new_staging_path(spark, "warehouse"),
    )


def partitioned_warehouse_build(
    spark: SparkSession,
    data_dir: str,
    year: int = 2026,
    month: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the month-partitioned fact table from CSV files, and read one partition without scanning the others."""
    warehouse = rebuild_from_csv(
        spark,
        _restore_csv_folder(spark, data_dir),
        output_dir or new_staging_path(spark, "warehouse"),
    )
    month_star = replace(
        warehouse.star(), facts=warehouse.facts.read_partition(year, month)
    )
    return month_star.resolve(*SALE_COLUMNS, "year", "month")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    first_run_at: DateLike = "2026-04-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the feed as of ``first_run_at``, then the remainder, and return the facts joined to their dimensions."""
    orders, catalogue = _read_feed_and_catalogue(spark, data_dir)
    warehouse = Warehouse(spark, output_dir or new_staging_path(spark, "warehouse"))
    load_new_orders(warehouse, _filter_received_before(orders, first_run_at), catalogue)
    load_new_orders(warehouse, orders, catalogue)
    return warehouse.star().resolve(
        "order_id", "product_id", "customer_id", "city", "order_date", *MEASURES
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: the second of three loads fails between writing facts and saving the high-water mark."""
    orders, catalogue = _read_feed_and_catalogue(spark, data_dir)
    warehouse_dir = new_staging_path(spark, "warehouse")
    load_new_orders(
        Warehouse(spark, warehouse_dir),
        _filter_received_before(orders, "2026-03-01"),
        catalogue,
    )

    failing_warehouse = Warehouse(spark, warehouse_dir)
    failing_warehouse.mark = _FailingHighWaterMark(spark, failing_warehouse.mark.folder)
    with suppress(_SimulatedFailure):
        load_new_orders(
            failing_warehouse, _filter_received_before(orders, "2026-05-01"), catalogue
        )

    restarted_warehouse = Warehouse(spark, warehouse_dir)
    load_new_orders(restarted_warehouse, orders, catalogue)
    return restarted_warehouse.star().resolve(*SALE_COLUMNS)


def load_rerun_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate reruns: load the feed twice, then a stale copy of it, and return the run log."""
    orders, catalogue = _read_feed_and_catalogue(spark, data_dir)
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    for feed in (orders, orders, _filter_received_before(orders, "2026-04-01")):
        load_new_orders(warehouse, feed, catalogue)
    return warehouse.runs.read().drop("incomplete_rows")


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = "2026-07-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Bootstrap from the stored star schema, run the daily pipeline, and return each fact with its customer version."""
    warehouse = Warehouse(spark, output_dir or new_staging_path(spark, "warehouse"))
    if not warehouse.mark.exists():
        warehouse.adopt(read_star(spark, data_dir))
    DailyRun(warehouse, run_date, retry_delay=5).run(
        *_read_feed_and_catalogue(spark, data_dir)
    )
    return warehouse.star().resolve(
        "order_id", "customer_id", "city", "effective_date", "order_date", *MEASURES
    )


def full_flow_report(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline three times on a growing feed, and return a warehouse summary for each run."""
    orders, catalogue = _read_feed_and_catalogue(spark, data_dir)
    warehouse_dir = output_dir or new_staging_path(spark, "warehouse")
    feeds_by_date = {
        day: _filter_received_before(orders, day)
        for day in ("2026-03-01", "2026-05-01")
    } | {"2026-07-01": orders}
    reports = []
    for day, feed in feeds_by_date.items():
        pipeline = DailyRun(
            Warehouse(spark, warehouse_dir),
            day,
            threshold,
            retry_delay=5,
            policy=FEED_POLICY,
        )
        replace(pipeline, recount_rejects=True).run(feed, catalogue)
        reports.append(_build_category_run_report(pipeline.warehouse, day))
    return reduce(DataFrame.unionByName, reports)


def quality_gated_load(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the daily batches whose rejection rate is within ``threshold``, and return the stored facts."""
    warehouse = Warehouse(spark, output_dir or new_staging_path(spark, "warehouse"))
    load_with_quality_gate(
        warehouse, *_read_feed_and_catalogue(spark, data_dir), threshold
    )
    return warehouse.star().resolve(
        "order_id", "load_date", "product_id", "customer_id", "order_date", *MEASURES
    )


def held_batch_release(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a quality-gated load, release the held batches, and return the facts from those batches."""
    warehouse = Warehouse(spark, output_dir or new_staging_path(spark, "warehouse"))
    held_dates = load_with_quality_gate(
        warehouse, *_read_feed_and_catalogue(spark, data_dir), threshold
    )
    release_batches(warehouse, held_dates)
    return (
        warehouse.star()
        .resolve("load_date", *SALE_COLUMNS)
        .filter(col("load_date").isin(held_dates))
    )


class _SimulatedFailure(Exception):
    """Raised to abort a load at a chosen point in a simulation."""


class _FailingHighWaterMark(HighWaterMark):
    def save(self, order_id: int) -> None:
        raise _SimulatedFailure(f"stopped before saving the mark {order_id}")


def _read_feed_and_catalogue(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders, products = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    return orders.withColumn("load_date", arrival_date()), stage(
        deduplicate_catalogue(products)
    )


def _build_category_run_report(warehouse: Warehouse, run_date: DateLike) -> DataFrame:
    """Return the revenue report with counts of facts on expired customer versions and run-level metrics."""
    day, rejection_rate = as_date(run_date), None
    if warehouse.metrics.snapshot().folders:
        (rejection_rate,) = (
            warehouse.metrics.read()
            .filter(col("load_date") == day)
            .agg(F.max("rejection_rate"))
            .first()
        )
    star = warehouse.star()
    expired_versions = star.customers.filter(
        "NOT is_current" if warehouse.keeps_history else "false"
    )
    # Stage the expired versions so the join is planned on their size rather than that of the whole dimension.
    expired_star = replace(
        star, customers=stage(expired_versions.select("customer_key", "customer_id"))
    )
    counts_by_product = (
        expired_star.sales("product_key", "customer_id").groupBy("product_key").count()
    )
    expired_order_counts = counts_by_product.join(star.products, "product_key").select(
        "category", "count"
    )
    return (
        warehouse.revenue_report.read()
        .unionByName(expired_order_counts, allowMissingColumns=True)
        .groupBy(lit(day).alias("run_date"), "category")
        .agg(
            F.sum("orders").alias("orders"),
            coalesce(F.sum("count"), lit(0)).alias("history_orders"),
            F.sum("total_revenue").alias("total_revenue"),
            lit(warehouse.customers.snapshot().properties.get("row_count"))
            .cast("bigint")
            .alias("customer_versions"),
            lit(rejection_rate).cast("double").alias("rejection_rate"),
        )
    )


def _filter_received_before(orders: DataFrame, cutoff_date: DateLike) -> DataFrame:
    return orders.filter(
        col("received_at") < lit(as_date(cutoff_date)).cast("timestamp_ntz")
    )


def _restore_csv_folder(spark: SparkSession, data_dir: str) -> str:
    orders, products = read_inputs(
        spark, data_dir, "order_csv_lines", "product_csv_lines"
    )
    csv_dir = new_staging_path(spark, "csv-input")
    run_concurrently(
        spark,
        partial(unpack_files, orders, schemas.ORDER, f"{csv_dir}/orders"),
        partial(unpack_files, products, schemas.PRODUCT, f"{csv_dir}/products"),
    )
    return csv_dir
