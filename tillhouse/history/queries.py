"""Built-in SCD Type 2 jobs that run against a data directory.

Jobs that persist results write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tillhouse.functions.dates import DateLike
from tillhouse.history import point_in_time, versions
from tillhouse.history.audit import audit_history, repair_history
from tillhouse.history.versions import CUSTOMER_CITY_SCD2, Scd2Config
from tillhouse.modelling.star import read_star
from tillhouse.operators.winners import DELIVERY_PRECEDENCE, get_latest_records
from tillhouse.quality.rules import STRICT_RULES, clean_orders
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.storage.staging import new_staging_path
from tillhouse.storage.table import Table


def scd2_init(
    spark: SparkSession,
    data_dir: str,
    load_date: DateLike = "2026-01-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the product dimension as an initial SCD2 table in which every row is current."""
    return _stored(
        versions.init_history(
            read_input(spark, data_dir, "stored_products"), load_date
        ),
        output_dir,
    )


def scd2_apply(
    spark: SparkSession,
    data_dir: str,
    load_date: DateLike = "2026-06-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the entire customer feed into the stored history as a single load, tracking city changes."""
    history, feed = read_inputs(spark, data_dir, "stored_customers", "customer_feed")
    return _stored(
        versions.merge_load(history, feed, CUSTOMER_CITY_SCD2, load_date), output_dir
    )


def scd2_replay_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every load of the customer feed, tracking city and segment changes."""
    history, feed = read_inputs(spark, data_dir, "stored_customers", "customer_feed")
    config = replace(CUSTOMER_CITY_SCD2, tracked=("city", "segment"))
    return _stored(versions.merge_loads(history, feed, config), output_dir)


def scd2_product_prices(
    spark: SparkSession,
    data_dir: str,
    since: DateLike = "2026-01-01",
    load_date: DateLike = "2026-06-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Initialize product history at ``since`` and merge the new catalogue. A rename alone creates no version."""
    products, catalogue = read_inputs(
        spark, data_dir, "stored_products", "raw_products"
    )
    config = Scd2Config(
        "product_id", "product_key", ("category", "unit_price"), DELIVERY_PRECEDENCE
    )
    history = versions.init_history(products, since)
    return _stored(
        versions.merge_load(history, catalogue, config, load_date), output_dir
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single current version per customer, so joins on ``customer_id`` do not fan out."""
    return versions.current_versions(
        read_input(spark, data_dir, "stored_customers"), CUSTOMER_CITY_SCD2
    )


def scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expired customer versions with the number of days each was valid."""
    return versions.get_expired_versions(
        read_input(spark, data_dir, "stored_customers")
    )


def scd2_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each customer's city history from clean orders, using the highest ``order_id`` per day."""
    orders = clean_orders(*read_inputs(spark, data_dir, "raw_orders", "raw_products"))
    records = orders.filter(isnotnull("order_date")).withColumnsRenamed(
        {"customer_city": "city", "order_date": "effective_date"}
    )
    return versions.build_versions(
        records, replace(CUSTOMER_CITY_SCD2, precedence=("order_id", "feed_seq"))
    )


def scd2_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild city history with the feed's changes applied at their actual effective dates."""
    return versions.apply_backdated_changes(
        *read_inputs(spark, data_dir, "stored_customers", "customer_feed"),
        CUSTOMER_CITY_SCD2,
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with incorrect current flags, empty or reversed versions, overlaps or gaps."""
    return audit_history(read_input(spark, data_dir, "stored_customers"), "customer_id")


def scd2_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer history with overlaps, gaps and current flags fixed, preserving all surrogate keys."""
    return _stored(
        repair_history(
            read_input(spark, data_dir, "stored_customers"), CUSTOMER_CITY_SCD2
        ),
        output_dir,
    )


def scd2_month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: DateLike = "2024-01-31",
    last: DateLike = "2025-12-31",
) -> DataFrame:
    """Count customers by city and segment as of each month end."""
    history = read_input(spark, data_dir, "stored_customers")
    counts = point_in_time.month_end_counts(
        history, CUSTOMER_CITY_SCD2, ["city", "segment"], first, last
    )
    return counts.withColumnRenamed("count", "customers")


def fact_asof_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid order to its customer's city and segment as of the order date."""
    raw_orders, products, loads = read_inputs(
        spark, data_dir, "raw_orders", "raw_products", "customer_feed"
    )
    orders = get_latest_records(
        clean_orders(raw_orders, products, STRICT_RULES), ["order_id"]
    )
    return point_in_time.join_attributes_as_of_order_date(
        orders.select("order_id", "customer_id", "order_date"),
        loads,
        ["city", "segment"],
        skewed_like=raw_orders,
    )


def fact_relink_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the facts relinked to the customer versions valid on their order dates, and return the repairs."""
    star = read_star(spark, data_dir)
    base_dir = output_dir or new_staging_path(spark, "relink")
    repairs = Table(spark, f"{base_dir}/repairs").store(
        point_in_time.find_mislinked_facts(star)
    )
    Table(spark, f"{base_dir}/fact_sales").overwrite(
        point_in_time.relink_facts(star.facts, repairs)
    )
    return repairs


def _stored(history: DataFrame, output_dir: str | None) -> DataFrame:
    return Table(
        history.sparkSession,
        output_dir or new_staging_path(history.sparkSession, "history"),
    ).store(history)
