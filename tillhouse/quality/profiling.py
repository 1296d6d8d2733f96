"""Profile a feed's value distributions to help set validation rules, look-back periods and thresholds.

Exact percentiles are computed from histograms, so each window partition holds a group's distinct
values rather than all of its rows.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_distinct,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import arrival_date, week_start
from tillhouse.operators.joins import lookup


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact cardinality, min, max and mode, with values cast to strings."""

    def profile_column(name: str) -> DataFrame:
        value, count = col("value"), col("count")
        non_null_count = when(value.isNotNull(), count)
        most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))["value"]
        return (
            df.groupBy(col(name).alias("value"))
            .count()
            .agg(
                lit(name).alias("column_name"),
                coalesce(F.sum(count), lit(0)).alias("row_count"),
                coalesce(F.sum(when(value.isNull(), count)), lit(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
                most_frequent.cast("string").alias("top_value"),
                coalesce(F.max(non_null_count), lit(0)).alias("top_count"),
            )
        )

    # Each union branch scans one column, so together they read the columnar input only once.
    return reduce(DataFrame.unionByName, map(profile_column, columns))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's most frequent values in a single pass, using fixed-size frequency sketches.

    Every non-null value in at least ``min_share`` of the rows is reported, and none in less than half
    that share. The error in ``estimated_rows`` is at most a quarter of ``min_share`` times the row count.
    """
    # A sketch with m counters has an error of at most 3.5/m of the row count.
    num_counters = ceil(16 / min_share)
    top_k = ceil(2 / min_share) + 1

    def estimate_top_values(name: str) -> Column:
        sketch = call_function(
            "approx_top_k", col(name).cast("string"), lit(top_k), lit(num_counters)
        )
        return struct(lit(name).alias("column_name"), sketch.alias("entries"))

    return (
        df.agg(
            F.count("*").alias("total_rows"),
            array(*map(estimate_top_values, columns)).alias("columns"),
        )
        .select("total_rows", inline("columns"))
        .select(
            "column_name",
            inline("entries").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            isnotnull("value")
            & (col("estimated_rows") >= col("total_rows") * min_share * 0.75)
        )
    )


def compute_weekly_arrival_lag(
    orders: DataFrame, late_after_days: int = 1
) -> DataFrame:
    """Return exact percentiles of the lag in days between order date and arrival, per arrival week."""
    lag, count = col("lag"), col("count")
    histogram = (
        orders.filter(isnotnull("order_date"))
        .select(
            "feed_seq",
            week_start(arrival_date()).alias("week_start"),
            datediff(arrival_date(), "order_date").alias("lag"),
        )
        .distinct()
        .groupBy("week_start", "lag")
        .count()
    )
    percentiles = {
        f"p{percent}_lag": _percentile_candidate("week_start", lag, percent)
        for percent in (50, 95, 99)
    }
    return (
        histogram.withColumns(percentiles)
        .groupBy("week_start")
        .agg(
            F.sum(count).alias("deliveries"),
            F.sum(when(lag < 0, count).otherwise(0)).alias("future_dated"),
            F.sum(when(lag > late_after_days, count).otherwise(0)).alias("late"),
            *(F.min(name).alias(name) for name in percentiles),
            F.max(lag).alias("max_lag"),
        )
    )


def find_quantity_outliers(orders: DataFrame, mad_threshold: int = 10) -> DataFrame:
    """Return deliveries whose quantity exceeds the product's median by more than ``mad_threshold`` MADs.

    The median absolute deviation (MAD) is floored at 1, so a quantity of 2 is not flagged for
    products that normally sell in single units.
    """
    quantity = col("quantity")
    eligible_orders = orders.filter(isnotnull("product_id") & (quantity > 0)).select(
        "feed_seq", "order_id", "product_id", "quantity"
    )
    product_stats = (
        eligible_orders.groupBy("product_id", "quantity")
        .agg(count_distinct("feed_seq").alias("count"))
        .withColumn(
            "median_quantity", _percentile_candidate("product_id", quantity, 50)
        )
        .withColumn(
            "median_quantity",
            F.min("median_quantity").over(Window.partitionBy("product_id")),
        )
        .withColumn(
            "median_deviation",
            _percentile_candidate(
                "product_id", F.abs(quantity - col("median_quantity")), 50
            ),
        )
        .groupBy("product_id")
        .agg(
            F.min("median_quantity").alias("median_quantity"),
            F.min("median_deviation").alias("median_deviation"),
        )
    )
    upper_bound = (
        col("median_quantity")
        + greatest("median_deviation", lit(1)).cast("bigint") * mad_threshold
    )
    # The upper bound is at least ``mad_threshold`` + 1, so nearly all rows can be filtered out before the join.
    candidates = eligible_orders.filter(quantity > mad_threshold + 1)
    return (
        lookup(candidates, product_stats, ["product_id"], "inner")
        .filter(quantity > upper_bound)
        .distinct()
    )


def _percentile_candidate(group_col: str, value: Column, percent: int) -> Column:
    """Return ``value`` where the cumulative count reaches ``percent`` of the group total, otherwise null.

    Expects a histogram with a ``count`` column. The minimum result within a group is its percentile.
    """
    group_window = Window.partitionBy(group_col)
    reaches_percentile = (
        F.sum("count").over(group_window.orderBy(value)) * 100
        >= F.sum("count").over(group_window) * percent
    )
    return when(reaches_percentile, value)
