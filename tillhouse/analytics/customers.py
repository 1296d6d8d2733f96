"""Customer reports. Customers are identified by ``customer_id`` across all of their SCD2 versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    datediff,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    struct,
    trunc,
    when,
    xxhash64,
)

from tillhouse.functions.money import cents
from tillhouse.history.versions import CUSTOMER_CITY_SCD2, current_versions
from tillhouse.modelling.star import Star
from tillhouse.operators.joins import lookup
from tillhouse.operators.numbering import running_total
from tillhouse.storage.staging import stage

# 2^14 registers give a standard error of 0.8 percent, in at most 16 KB per sketch.
_SKETCH_PRECISION = 14


def compute_rfm_metrics(star: Star) -> DataFrame:
    """Return ``recency_days``, ``orders`` and ``revenue_cents`` per customer.

    Recency is relative to the latest order date across all customers.
    """
    customer_totals = stage(
        star.sales("customer_key", "order_date", "revenue")
        .groupBy("customer_key")
        .agg(
            F.max("order_date").alias("last_order"),
            count("*").alias("orders"),
            F.sum(cents()).alias("cents"),
        )
        .join(star.customers.filter(isnotnull("customer_id")), "customer_key")
        .groupBy("customer_id")
        .agg(
            F.max("last_order").alias("last_order"),
            F.sum("orders").alias("orders"),
            F.sum("cents").alias("cents"),
        )
    )
    recency = datediff(customer_totals.agg(F.max("last_order")).scalar(), "last_order")
    return customer_totals.select(
        "customer_id",
        recency.alias("recency_days"),
        "orders",
        col("cents").alias("revenue_cents"),
    )


def rfm_scores(rfm_metrics: DataFrame, levels: int = 5) -> DataFrame:
    """Score each metric from ``compute_rfm_metrics`` from 1 to ``levels`` by percentile rank.

    The rank is the share of customers with a strictly worse value, so ties get the same score.
    Only a histogram of the metrics is ranked. The resulting score thresholds are small enough to
    collect to the driver, so customers are then scored without a shuffle.
    """
    metric_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("orders"),
        "monetary_score": col("revenue_cents"),
    }
    histogram = (
        rfm_metrics.withColumns(metric_exprs)
        .unpivot([], list(metric_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    # Each metric counts every customer once, so the running total modulo the customer count resets per metric.
    customer_count_sql = f"(grand_total div {len(metric_exprs)})"
    level = expr(
        f"1 + (running_total - count) % {customer_count_sql} * {levels} div {customer_count_sql}"
    )
    thresholds = (
        running_total(histogram, ["score", "merit"], "count")
        .groupBy("score", level)
        .min("merit")
        .collect()
    )

    def build_score_column(name: str) -> Column:
        levels_met = (
            when(metric_exprs[name] >= threshold, level)
            for score, level, threshold in thresholds
            if score == name
        )
        return array_max(array(lit(1), *levels_met))

    return rfm_metrics.withColumns(
        {name: build_score_column(name) for name in metric_exprs}
    )


def monthly_cohorts(star: Star) -> DataFrame:
    """Return monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    months_since = months_between("active_month", "cohort_month").cast("int")
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        star.sales("customer_id", "order_date", "revenue")
        .groupBy("customer_id", trunc("order_date", "month").alias("active_month"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("retention", col("active_customers") / cohort_size)
        .select(
            "cohort_month", "months_since", "active_customers", "retention", "revenue"
        )
    )


def sales_by_city(star: Star) -> DataFrame:
    """Aggregate orders and revenue by the customer's city at the time of sale and by their current city.

    Customers without a current version fall back to their city at the time of sale.
    """
    versions = star.customers.filter(isnotnull("customer_id"))
    current_cities = current_versions(versions, CUSTOMER_CITY_SCD2).select(
        "customer_id", struct("city").alias("home")
    )
    cities = lookup(
        versions.select("customer_key", "customer_id", "city"),
        current_cities,
        ["customer_id"],
    )
    current_city = coalesce("home", struct("city"))["city"]

    def build_aggregations(view: str) -> list[Column]:
        in_view = col("view") == view
        return [
            F.sum(when(in_view, col("orders")).otherwise(0)).alias(f"orders_{view}"),
            F.sum(when(in_view, col("revenue"))).alias(f"revenue_{view}"),
        ]

    return (
        sales_per_version(star.facts)
        .join(cities, "customer_key")
        .unpivot(
            ["orders", "revenue"],
            [col("city").alias("then"), current_city.alias("now")],
            "view",
            "city",
        )
        .groupBy("city")
        .agg(*build_aggregations("then"), *build_aggregations("now"))
    )


def sales_per_version(facts: DataFrame) -> DataFrame:
    """Aggregate ``orders`` and ``revenue`` per ``customer_key`` for a one-to-one join with the customer dimension."""
    return facts.groupBy("customer_key").agg(
        count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )


def buyer_sketches(star: Star) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of buyers per category and month."""
    # Hash the ids first because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_PRECISION)
    return (
        star.sales("category", "year", "month", "customer_id")
        .groupBy("category", "year", "month")
        .agg(count("*").alias("orders"), buyer_sketch.alias("buyers"))
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall by merging the ``buyer_sketches`` output."""
    level = (
        when(grouping("year") == 1, "category")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    keys = ["category", "year", "month"]
    return (
        sketches.groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
        .select("level", *keys, "orders", "customers")
    )
