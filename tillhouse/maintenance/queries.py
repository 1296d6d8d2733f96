"""Predefined jobs that load a data directory's facts into a table and run maintenance operations on it.

Jobs write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, isnull, lit

from tillhouse import schemas
from tillhouse.analytics.revenue import monthly_sales
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateLike
from tillhouse.maintenance import changes, partitions
from tillhouse.maintenance.compaction import compact
from tillhouse.maintenance.journal import (
    BATCH_PRECEDENCE,
    FactJournal,
    MergeCounts,
    iter_batches,
)
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.modelling.star import MEASURES, Star, read_star
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.upsert import upsert
from tillhouse.operators.winners import get_latest_records
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.storage.staging import new_staging_path
from tillhouse.storage.table import Table, monthly_table

_ATTEMPT_LOG_SCHEMA = schemas.build_schema(
    load_date=schemas.DATE,
    attempt=schemas.INT,
    **dict.fromkeys(MergeCounts._fields, schemas.BIGINT),
)


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fact batches in date order, one atomic commit each, and return the resulting table."""
    return (
        _create_journal_with_batches(spark, data_dir, output_dir)
        .read()
        .select(*schemas.FACT.names)
    )


def fact_upsert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch twice into a new table and return the merge counts per attempt; the replay is a no-op."""
    journal = FactJournal(spark, new_staging_path(spark, "facts"))
    attempt_log = [
        (load_date, attempt, *journal.upsert_counted(batch_df))
        for load_date, batch_df in iter_batches(
            read_input(spark, data_dir, "fact_batches")
        )
        for attempt in (1, 2)
    ]
    return literal_rows(spark, attempt_log, _ATTEMPT_LOG_SCHEMA)


def concurrent_fact_merges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches concurrently from independent writers; the result matches a sequential run."""
    journal = _create_journal(spark, data_dir, output_dir)
    batches = iter_batches(read_input(spark, data_dir, "fact_batches"))
    run_concurrently(
        spark,
        *(
            partial(FactJournal(spark, journal.table.folder).upsert, batch_df)
            for _, batch_df in batches
        ),
    )
    return journal.read().select(*schemas.FACT.names)


def fact_time_travel(
    spark: SparkSession,
    data_dir: str,
    as_of: DateLike = "2026-01-03",
    output_dir: str | None = None,
) -> DataFrame:
    """Commit each batch as a version with its load date and row count, then read the table at the ``as_of`` date."""
    journal = _create_journal(spark, data_dir, output_dir)
    for _, batch_df in iter_batches(read_input(spark, data_dir, "fact_batches")):
        journal.upsert_counted(batch_df)
    return journal.read_as_of(as_of).select(*schemas.FACT.names)


def fact_batch_rollback(
    spark: SparkSession,
    data_dir: str,
    load_date: DateLike = "2026-01-03",
    output_dir: str | None = None,
) -> DataFrame:
    """Load all batches, roll back the ``load_date`` batch, and return the outcome for each of its orders."""
    return _create_journal_with_batches(spark, data_dir, output_dir).withdraw(load_date)


def fact_journal_fold(
    spark: SparkSession,
    data_dir: str,
    through: DateLike = "2026-01-04",
    output_dir: str | None = None,
) -> DataFrame:
    """Load all batches, compact those up to ``through`` into the base to speed up reads, and return the table."""
    journal = _create_journal(spark, data_dir, output_dir)
    journal.upsert(read_input(spark, data_dir, "fact_batches"))
    journal.fold(through)
    return journal.read().select(
        *schemas.FACT.names, isnull("load_date").alias("in_base")
    )


def fact_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each batch's inserts and updates with their before and after values, excluding no-op updates."""
    return _create_change_feed(spark, data_dir, output_dir).read()


def revenue_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the category summary after each batch, computed incrementally from the prior summary and change feed."""
    facts_df, products_df = read_inputs(
        spark, data_dir, "stored_facts", "stored_products"
    )
    summary_table = Table(
        spark,
        output_dir or new_staging_path(spark, "summaries"),
        partition_by=["load_date"],
        gather=False,
    )
    initial_df = changes.category_summary(facts_df, products_df).select(
        lit(None).cast("date").alias("load_date"), "*"
    )
    change_feed, _ = run_concurrently(
        spark,
        partial(_create_change_feed, spark, data_dir),
        partial(summary_table.overwrite, initial_df),
    )
    previous_date = None
    for load_date, _ in iter_batches(read_input(spark, data_dir, "fact_batches")):
        summary_df = changes.refresh_summary(
            summary_table.read_partition(previous_date).drop("load_date"),
            change_feed.read_partition(load_date),
            products_df,
        )
        summary_table.replace_partitions(
            summary_df.withColumn("load_date", lit(load_date))
        )
        previous_date = load_date
    return summary_table.read().filter(isnotnull("load_date"))


def fact_upsert_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all batches into the monthly partitions, and compare each partition before and after."""
    star = read_star(spark, data_dir)
    table = _create_monthly_fact_table(star, output_dir)
    before = table.snapshot()
    latest_df = get_latest_records(
        read_input(spark, data_dir, "fact_batches"), ["order_id"], BATCH_PRECEDENCE
    )
    after = upsert(table, replace(star, facts=latest_df).facts_by_month())
    return partitions.compare_partitions(table, before, after)


def partition_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts partitioned by month, and return row and file statistics for each partition."""
    return partitions.build_partition_inventory(
        _create_monthly_fact_table(read_star(spark, data_dir), output_dir)
    )


def partition_pruned_report(
    spark: SparkSession,
    data_dir: str,
    start_date: DateLike = "2025-10-15",
    end_date: DateLike = "2025-12-24",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the facts partitioned by month, and report sales for the date range using partition pruning."""
    star = read_star(spark, data_dir)
    pruned_df = partitions.read_months(
        _create_monthly_fact_table(star, output_dir), start_date, end_date
    )
    return monthly_sales(replace(star, facts=pruned_df), start_date, end_date)


def compact_partitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each batch to the monthly partitions as separate files, compact, and report row and file counts."""
    star = read_star(spark, data_dir)
    table = _create_monthly_fact_table(star, output_dir)
    batches = iter_batches(read_input(spark, data_dir, "fact_batches"))
    run_concurrently(
        spark,
        *(
            partial(table.append, replace(star, facts=batch_df).facts_by_month())
            for _, batch_df in batches
        ),
    )
    snapshots = {"files_before": table.snapshot(), "files_after": compact(table)}
    df = table.read()
    for name, snapshot in snapshots.items():
        file_counts_df = partitions.get_folder_sizes(table, snapshot).select(
            "year", "month", col("file_count").alias(name)
        )
        df = df.unionByName(file_counts_df, allowMissingColumns=True)
    return df.groupBy("year", "month").agg(
        count("order_id").alias("row_count"),
        count_distinct("order_id").alias("distinct_orders"),
        *(F.sum(name).alias(name) for name in ("quantity", "revenue", *snapshots)),
    )


def month_reprice_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    month: int = 12,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the facts partitioned by month, backfill one month with the new catalogue prices, and return the table."""
    star = read_star(spark, data_dir)
    table = _create_monthly_fact_table(star, output_dir)
    catalogue = deduplicate_catalogue(read_input(spark, data_dir, "raw_products"))
    partitions.reprice_month(table, year, month, star.products, catalogue)
    facts_df = table.read().select(
        "order_id", "year", "month", "quantity", "revenue", "restated"
    )
    return facts_df.fillna({"restated": False})


def _create_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactJournal:
    journal = FactJournal(spark, output_dir or new_staging_path(spark, "facts"))
    journal.start_from(read_input(spark, data_dir, "stored_facts"))
    return journal


def _create_journal_with_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactJournal:
    journal = _create_journal(spark, data_dir, output_dir)
    for _, batch_df in iter_batches(read_input(spark, data_dir, "fact_batches")):
        journal.upsert(batch_df)
    return journal


def _create_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Table:
    change_feed = Table(
        spark,
        output_dir or new_staging_path(spark, "change-feed"),
        partition_by=["load_date"],
    )
    change_feed.replace_partitions(
        changes.build_change_feed(
            *read_inputs(spark, data_dir, "stored_facts", "fact_batches")
        )
    )
    return change_feed


def _create_monthly_fact_table(star: Star, output_dir: str | None) -> Table:
    spark = star.facts.sparkSession
    table = monthly_table(
        spark, output_dir or new_staging_path(spark, "facts-by-month")
    )
    table.overwrite(star.facts_by_month())
    return table
