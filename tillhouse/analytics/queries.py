"""Built-in reporting jobs for the star schema stored in a data directory.

Jobs that persist data write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, identity, revenue
from tillhouse.analytics.baskets import find_frequent_itemsets
from tillhouse.modelling.star import read_star
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.storage.staging import new_staging_path
from tillhouse.storage.table import Table


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue by product category, highest first."""
    facts, products = read_inputs(spark, data_dir, "stored_facts", "stored_products")
    return revenue.sort_by_revenue_desc(revenue.category_revenue(facts, products))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, year and month, with subtotals and a grand total."""
    return revenue.sales_rollup(read_star(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and monthly revenue share per category."""
    return revenue.category_growth(read_star(spark, data_dir))


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with trailing 7-day and year-to-date totals."""
    return revenue.daily_series(read_star(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each category and year."""
    return revenue.top_products(read_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return revenue.abc_classes(read_input(spark, data_dir, "stored_facts"))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order revenue per category and year."""
    return revenue.revenue_quantiles(read_star(spark, data_dir))


def revenue_city_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by customer city at the time of sale with sales by current city."""
    return customers.sales_by_city(read_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        customers.compute_rfm_metrics(read_star(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return customers.monthly_cohorts(read_star(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist HyperLogLog sketches per category and month, and estimate distinct buyers at each rollup level."""
    sketches = customers.buyer_sketches(read_star(spark, data_dir))
    return customers.estimate_distinct_buyers(
        Table(spark, output_dir or new_staging_path(spark, "buyer-sketches")).store(
            sketches
        )
    )


def customer_id_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renumbered customer id to the final id in its chain of changes."""
    return identity.resolve_current_ids(
        read_input(spark, data_dir, "customer_id_changes")
    )


def customer_identity_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per group of customer ids linked by any past id change."""
    return identity.sales_by_identity(
        read_star(spark, data_dir), read_input(spark, data_dir, "customer_id_changes")
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products bought by the same customer on the same day."""
    return find_frequent_itemsets(read_input(spark, data_dir, "stored_facts"))
