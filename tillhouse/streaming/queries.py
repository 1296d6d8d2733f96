"""Entry points that replay a data folder through a streaming job and return the resulting table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.history.versions import CUSTOMER_CITY_SCD2
from tillhouse.maintenance.journal import FactJournal
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.modelling.star import SALE_COLUMNS
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.line_archive import archived_names
from tillhouse.storage.staging import new_staging_path, stage
from tillhouse.storage.table import Table
from tillhouse.streaming import orders
from tillhouse.streaming.dimensions import StreamingHistoryTable
from tillhouse.streaming.facts import keep_category_report
from tillhouse.streaming.landing import CsvIngestion
from tillhouse.streaming.replay import replay_feed, replay_files


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order stream into a warehouse, including late and corrected orders, and return its facts."""
    orders_df, products_df = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    warehouse = Warehouse(spark, new_staging_path(spark, "warehouse"))
    replay_feed(
        orders_df,
        partial(
            orders.load_orders,
            catalogue=stage(deduplicate_catalogue(products_df)),
            warehouse=warehouse,
        ),
    )
    return warehouse.star().resolve(*SALE_COLUMNS)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each order CSV file exactly once as it arrives, and return the ingestion ledger."""
    lines_df = read_input(spark, data_dir, "order_csv_lines")
    ingestion = CsvIngestion(
        spark,
        new_staging_path(spark, "csv-intake"),
        schemas.ORDER,
        archived_names(lines_df),
    )
    replay_files(lines_df, schemas.ORDER, ingestion.watch)
    return ingestion.ledger()


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, dropping redeliveries and resends but keeping corrections."""
    output = Table(
        spark,
        new_staging_path(spark, "distinct-orders"),
        sort_by=["order_id"],
        schema=schemas.ORDER,
    )
    replay_feed(
        read_input(spark, data_dir, "raw_orders"),
        partial(orders.drop_resends, output=output),
    )
    return output.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and revenue per order date, counting orders over a week late separately."""
    orders_df, products_df = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    totals = Table(spark, new_staging_path(spark, "daily-revenue"))
    replay_feed(
        orders_df,
        partial(
            orders.book_daily_revenue,
            catalogue=stage(deduplicate_catalogue(products_df)),
            totals=totals,
        ),
    )
    return totals.read().drop("priced_orders")


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order stream's rejection rate over sliding six-hour windows, with alerts."""
    orders_df, products_df = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    metrics = Table(spark, new_staging_path(spark, "window-metrics"))
    replay_feed(
        orders_df,
        partial(
            orders.watch_rejection_rate,
            products=products_df,
            metrics=metrics,
            skewed_like=orders_df,
        ),
    )
    return metrics.read()


def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 city history from the customer stream."""
    history = StreamingHistoryTable(
        spark, new_staging_path(spark, "history"), CUSTOMER_CITY_SCD2
    )
    replay_feed(read_input(spark, data_dir, "customer_feed"), history.follow)
    return history.versions()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category report for the stored facts, incrementally updated from the stream of fact batches."""
    facts_df, batches_df, products_df = read_inputs(
        spark, data_dir, "stored_facts", "fact_batches", "stored_products"
    )
    folder = new_staging_path(spark, "live-report")
    journal = FactJournal(spark, f"{folder}/facts")
    report = Table(spark, f"{folder}/report")
    journal.start_from(facts_df)
    replay_feed(
        batches_df,
        partial(
            keep_category_report, journal=journal, products=products_df, report=report
        ),
    )
    return report.read()
