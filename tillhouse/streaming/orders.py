"""Streaming jobs that consume raw orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, isnotnull, when, window

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import arrival_date, year_and_month
from tillhouse.functions.money import line_revenue
from tillhouse.maintenance.compaction import compact
from tillhouse.maintenance.corrections import MergeOnReadTable
from tillhouse.maintenance.totals import refresh_totals, signed_revenue_columns
from tillhouse.operators.joins import lookup, unseen
from tillhouse.operators.pruning import build_range_filter
from tillhouse.operators.upsert import upsert
from tillhouse.operators.winners import top_n_per_group
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.metrics import ALERT_THRESHOLD, with_alert
from tillhouse.quality.rules import IS_CLEAN, STRICT_RULES, clean_orders, tag_orders
from tillhouse.storage.files import ZSTD_OPTIONS
from tillhouse.storage.staging import stage, staging_scope
from tillhouse.storage.table import Table
from tillhouse.streaming.increments import MicroBatch, StreamJob


def load_orders(
    stream: DataFrame, catalogue: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Validate each micro-batch, quarantine rejected rows and upsert the rest into ``warehouse``.

    Late rows are never dropped, and each order's latest record is kept regardless of which micro-batch
    contains it. ``catalogue`` is loaded into the product dimension once, up front, not per micro-batch.
    """
    with staging_scope(warehouse.spark):
        warehouse.refresh_products(catalogue)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        orders_df = batch_df.withColumn("load_date", arrival_date())
        tagged_df = stage(
            tag_orders(orders_df, catalogue, STRICT_RULES, best_sellers=True),
            **ZSTD_OPTIONS,
        )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.quarantine_rejects, tagged_df),
            partial(warehouse.store_orders, tagged_df.filter(IS_CLEAN), catalogue=None),
        )

    return StreamJob(
        stream, process_batch, f"{warehouse.folder}/_progress", warehouse.tidy
    )


def drop_resends(stream: DataFrame, output: Table) -> StreamJob:
    """Deduplicate orders and append them to ``output``, however far apart the duplicates arrive.

    Corrections differ in at least one order column, so they are kept. Rows with a null ``order_id`` are dropped.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        if (snapshot := output.snapshot()).folders:
            existing_df = output.read(snapshot).filter(
                build_range_filter(batch_df, "order_id")
            )
            output.append(unseen(batch_df, existing_df, schemas.ORDER.names))
        else:
            output.append(batch_df.distinct())

    keyed_stream = stream.filter(isnotnull("order_id")).select(*schemas.ORDER.names)
    return StreamJob(
        keyed_stream,
        process_batch,
        f"{output.folder}/_progress",
        partial(compact, output),
    )


def book_daily_revenue(
    stream: DataFrame, catalogue: DataFrame, totals: Table, late_after_days: int = 7
) -> StreamJob:
    """Maintain order counts and revenue per order date in ``totals``, counting late orders separately.

    Each order is counted once, using its first valid record. It is late if that record arrived more
    than ``late_after_days`` after the order date. Unlike an event-time watermark, this evaluates each
    row independently, so one misdated order cannot make the others late.
    """
    bookings = MergeOnReadTable(
        totals.spark,
        f"{totals.folder}/bookings",
        ["order_id"],
        partition_by=["year", "month"],
        priority="-feed_seq",
    )
    update_totals = partial(
        refresh_totals, totals, bookings, _to_daily_measures, "revenue"
    )

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        earliest_df = top_n_per_group(
            clean_orders(batch_df, catalogue, STRICT_RULES),
            ["order_id"],
            ["feed_seq"],
            1,
        )
        priced_df = lookup(
            earliest_df,
            catalogue.select("product_id", "unit_price"),
            ["product_id"],
            skewed_like=batch_df,
        )
        is_late = datediff(arrival_date(), "order_date") > late_after_days
        bookings_df = priced_df.select(
            "order_id",
            "feed_seq",
            "order_date",
            line_revenue().alias("revenue"),
            is_late.alias("is_late"),
        )
        bookings.upsert(bookings_df.withColumns(year_and_month("order_date")))
        update_totals()

    def run_maintenance() -> None:
        bookings.tidy()
        update_totals()

    return StreamJob(
        stream, process_batch, f"{totals.folder}/_progress", run_maintenance
    )


def _to_daily_measures(bookings: DataFrame) -> DataFrame:
    is_late, sign = col("is_late"), col("sign")
    revenue, priced_orders = signed_revenue_columns(
        when(~is_late, col("revenue")), "revenue"
    )
    on_time_delta = when(is_late, 0).otherwise(sign)
    late_delta = when(is_late, sign).otherwise(0)
    return bookings.select(
        "order_date",
        on_time_delta.alias("orders"),
        revenue,
        late_delta.alias("late_orders"),
        priced_orders,
    )


def watch_rejection_rate(
    stream: DataFrame,
    products: DataFrame,
    metrics: Table,
    threshold: float = ALERT_THRESHOLD,
    *,
    skewed_like: DataFrame | None = None,
) -> StreamJob:
    """Upsert the rejection rate and an ``alert`` flag into ``metrics`` for six-hour windows that slide hourly.

    Late rows are never dropped. No watermark is needed, since the state grows by only one row per
    hour. Pass historical orders as ``skewed_like`` to mitigate skew from hot products in the catalogue join.
    """
    window_counts_df = (
        tag_orders(stream, products, skewed_like=skewed_like)
        .groupBy(
            window("received_at", "6 hours", "1 hour")["start"].alias("window_start")
        )
        .agg(
            count("*").alias("total_rows"),
            count("reject_reason").alias("rejected_rows"),
        )
    )

    def process_batch(updated_windows_df: DataFrame, _: MicroBatch) -> None:
        upsert(
            metrics,
            with_alert(updated_windows_df, threshold).hint("rebalance"),
            ["window_start"],
        )

    return StreamJob(
        window_counts_df,
        process_batch,
        f"{metrics.folder}/_progress",
        partial(compact, metrics),
    )
