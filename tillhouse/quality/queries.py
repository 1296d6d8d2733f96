"""Data quality jobs for the order feed in a data directory. Each arrival date is one batch.

Jobs that persist results write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import arrival_date
from tillhouse.operators.numbering import highest
from tillhouse.quality import audits, late_orders, metrics, profiling
from tillhouse.quality.quarantine import replay_quarantine
from tillhouse.quality.rules import (
    IS_REJECTED,
    split_orders,
    split_and_store_orders,
    tag_orders,
    tag_orders_strictly,
)
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.storage.mark import filter_above_mark
from tillhouse.storage.staging import new_staging_path, stage
from tillhouse.storage.table import Table

_DELIVERY_COLUMNS = [*schemas.ORDER.names, "feed_seq"]


def validate_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed by the basic rules, then write and return both parts; clean rows have a null ``reject_reason``."""
    folder = output_dir or new_staging_path(spark, "validated")
    clean_df, rejected_df = split_and_store_orders(
        *_read_deliveries_and_products(spark, data_dir), folder
    )
    return clean_df.unionByName(rejected_df, allowMissingColumns=True)


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the feed using the strict rules, which also reject incomplete and superseded rows."""
    return tag_orders_strictly(*_read_deliveries_and_products(spark, data_dir))


def quarantine_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejects by batch and reason, rewrite the last batch to simulate a retry, and return the table."""
    tagged_df = _read_tagged_batches(spark, data_dir)
    rejected_df = stage(
        tagged_df.filter(IS_REJECTED).select(
            "load_date", "reject_reason", *_DELIVERY_COLUMNS
        )
    )
    folder = output_dir or new_staging_path(spark, "quarantine")
    table = Table(spark, folder, partition_by=["load_date"], sort_by=["reject_reason"])
    if partitions := table.replace_partitions(rejected_df).partitions:
        (last_load_date,) = max(partitions)
        table.replace_partitions(rejected_df.filter(col("load_date") == last_load_date))
    return table.read()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed against the stored products, then replay the quarantined rejects against the new catalogue."""
    deliveries, catalogue = _read_deliveries_and_products(spark, data_dir)
    clean_df, rejected_df = split_orders(
        deliveries, read_input(spark, data_dir, "stored_products")
    )
    folder = new_staging_path(spark, "replay")
    clean_table = Table(
        spark, f"{folder}/clean_orders", partition_by=["release"], gather=False
    )
    quarantine = Table(spark, f"{folder}/quarantine", partition_by=["reject_reason"])
    run_concurrently(
        spark,
        partial(clean_table.append, clean_df.withColumn("release", lit(0))),
        partial(quarantine.append, rejected_df),
    )
    return replay_quarantine(quarantine, clean_table, catalogue).select(
        "feed_seq",
        "order_id",
        "product_id",
        "first_reason",
        col("reject_reason").alias("final_reason"),
        isnull("reject_reason").alias("released"),
    )


def dq_metrics_gate(
    spark: SparkSession,
    data_dir: str,
    threshold: float = metrics.ALERT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each batch's rejection rate, with an alert where it exceeds ``threshold``."""
    metrics_df = metrics.batch_metrics(_read_tagged_batches(spark, data_dir), threshold)
    return (
        Table(spark, output_dir or new_staging_path(spark, "batch-metrics"))
        .store(metrics_df)
        .drop("reason_counts")
    )


def dq_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rejects by reason, including failures masked by an earlier rule."""
    return metrics.summarise_reject_reasons(
        *_read_batches_and_products(spark, data_dir)
    )


def dq_reject_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's rejection rate with the previous two weeks, flagging more than double as a spike."""
    return metrics.detect_reject_spikes(_read_tagged_batches(spark, data_dir))


def batch_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts by outcome: rejected, incomplete, superseded or loaded."""
    return metrics.reconcile_batches(_read_tagged_batches(spark, data_dir))


def delta_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvalidated feed rows whose order id is above the maximum stored order id."""
    orders, facts = read_inputs(spark, data_dir, "raw_orders", "stored_facts")
    return filter_above_mark(orders, highest(facts, "order_id")).select(
        *_DELIVERY_COLUMNS
    )


def daily_mark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark of each daily load, with the number of rows it picks up and skips."""
    return late_orders.build_high_water_mark_history(
        _read_tagged_batches(spark, data_dir)
    )


def late_order_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the late and corrected orders that daily loads missed as an upsert batch.

    The high-water mark is not advanced.
    """
    missed_df = late_orders.find_missed_orders(_read_tagged_batches(spark, data_dir))
    return Table(spark, output_dir or new_staging_path(spark, "catch-up")).store(
        missed_df
    )


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered product ids that are missing from the catalogue, with their impact and a likely match."""
    return audits.find_unlisted_products(
        *read_inputs(spark, data_dir, "raw_orders", "raw_products")
    )


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order ids, distinguishing redeliveries from conflicting versions."""
    return audits.find_duplicate_orders(read_input(spark, data_dir, "raw_orders"))


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order id ranges missing from both the stored facts and the feed, to check against the source."""
    orders, facts = read_inputs(spark, data_dir, "raw_orders", "stored_facts")
    return audits.find_missing_id_ranges(
        orders.select("order_id").unionByName(facts.select("order_id"))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 deliveries per validation outcome for manual review."""
    return audits.sample_for_review(_read_tagged_batches(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, range and most frequent value of every order column."""
    return profiling.profile_columns(
        read_input(spark, data_dir, "raw_orders"), schemas.ORDER.names
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, cities and products that account for roughly 1% or more of the feed."""
    orders = read_input(spark, data_dir, "raw_orders")
    return profiling.find_heavy_hitters(
        orders, ["customer_id", "customer_city", "product_id"]
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile order arrival lag in days, by week."""
    return profiling.compute_weekly_arrival_lag(
        read_input(spark, data_dir, "raw_orders")
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities that pass the range rule but are unusually high for their product."""
    return profiling.find_quantity_outliers(read_input(spark, data_dir, "raw_orders"))


def _read_deliveries_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders, products = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    return orders.select(*_DELIVERY_COLUMNS), products


def _read_batches_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    orders, products = read_inputs(spark, data_dir, "raw_orders", "raw_products")
    return orders.withColumn("load_date", arrival_date()), products


def _read_tagged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_orders(*_read_batches_and_products(spark, data_dir))
