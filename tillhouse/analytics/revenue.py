"""Revenue by category, period and product.

Categories are not normalized, and null is treated as its own category. Facts with an orphaned
product key are excluded, as are facts without a date in reports that require one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    grouping,
    lit,
    percentile_approx,
    sequence,
    try_divide,
    when,
    year,
)

from tillhouse.functions.dates import DateLike, as_date
from tillhouse.functions.money import cents, is_finite
from tillhouse.modelling.star import MEASURES, Star
from tillhouse.operators.numbering import running_total
from tillhouse.operators.winners import top_n_per_group
from tillhouse.storage.staging import stage


def category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``total_revenue`` per category. Facts are pre-aggregated by product so the join is one-to-one."""
    return (
        facts.groupBy("product_key")
        .agg(F.sum("revenue").alias("revenue"))
        .join(products, "product_key")
        .groupBy("category")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def sort_by_revenue_desc(report: DataFrame) -> DataFrame:
    """Sort a ``category_revenue`` report by descending revenue (nulls last), then by category."""
    return report.orderBy(desc_nulls_last("total_revenue"), "category")


def monthly_sales(star: Star, start_date: DateLike, end_date: DateLike) -> DataFrame:
    """Aggregate orders, quantity and revenue by month and category from ``start_date`` to ``end_date`` inclusive."""
    return (
        star.sales("order_date", "year", "month", "category", *MEASURES)
        .filter(col("order_date").between(as_date(start_date), as_date(end_date)))
        .groupBy("year", "month", "category")
        .agg(count("*").alias("orders"), *_sum_columns(*MEASURES))
    )


def sales_rollup(star: Star) -> DataFrame:
    """Roll up sales by category, year and month; ``level`` distinguishes a null category from the grand total.

    Facts are pre-aggregated by product and month, so only those aggregates are joined and expanded to each level.
    """
    level = (
        when(grouping("category") == 1, "total")
        .when(grouping("year") == 1, "category")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        star.sales("year", "month", "product_key", *MEASURES)
        .groupBy("year", "month", "product_key")
        .agg(count("*").alias("orders"), *_sum_columns(*MEASURES))
        .join(star.products.select("product_key", "category"), "product_key")
        .rollup("category", "year", "month")
        .agg(
            level.alias("level"),
            count_distinct("product_key").alias("products"),
            *_sum_columns("orders", *MEASURES)
        )
        .select("level", "category", "year", "month", "orders", "products", *MEASURES)
    )


def category_growth(star: Star) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and monthly revenue share per category.

    A ratio is null if its denominator is missing or zero; an earlier month never substitutes for a missing one.
    """
    monthly_groups = star.sales("category", "year", "month", "revenue").groupBy(
        "category", "year", "month"
    )
    month_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )
    denominator_windows = {
        "month_ratio": month_window.rangeBetween(-1, -1),
        "year_ratio": month_window.rangeBetween(-12, -12),
        "month_share": Window.partitionBy("year", "month"),
    }
    return monthly_groups.agg(*_sum_columns("revenue")).withColumns(
        {
            name: try_divide("revenue", F.sum("revenue").over(window))
            for name, window in denominator_windows.items()
        }
    )


def daily_series(star: Star) -> DataFrame:
    """Return zero-filled daily revenue in cents per category, with trailing 7-day and year-to-date totals."""
    daily_revenue = stage(
        star.sales("category", "order_date", "revenue")
        .groupBy("category", "order_date")
        .agg(F.sum(cents()).alias("revenue_cents"))
    )
    date_spine = daily_revenue.agg(
        sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    zero_rows = (
        daily_revenue.select("category")
        .distinct()
        .select("category", explode(date_spine), lit(0))
    )
    day_window = Window.partitionBy("category").orderBy("order_date")
    total_windows = {
        "week_cents": day_window.rowsBetween(-6, 0),
        "year_to_date_cents": day_window.partitionBy("category", year("order_date")),
    }
    return (
        daily_revenue.union(zero_rows)
        .groupBy("category", "order_date")
        .agg(*_sum_columns("revenue_cents"))
        .withColumns(
            {
                name: F.sum("revenue_cents").over(window)
                for name, window in total_windows.items()
            }
        )
    )


def top_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue per year and category, breaking ties by lowest product key."""
    yearly_sales = (
        star.sales("year", "product_key", *MEASURES)
        .groupBy("year", "product_key")
        .agg(*_sum_columns("quantity"), F.sum(cents()).alias("revenue_cents"))
        .join(
            star.products.select("product_key", "product_id", "category"), "product_key"
        )
    )
    ranked = top_n_per_group(
        yearly_sales, ["year", "category"], [desc("revenue_cents"), "product_key"], n
    )
    return ranked.select(
        "year",
        "category",
        "position",
        "product_key",
        "product_id",
        "quantity",
        "revenue_cents",
    )


def abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the cumulative share of higher-ranked products.

    A product is class A if that share is below ``a_percent``, B if below ``b_percent``, and C otherwise.
    """
    products = (
        facts.groupBy("product_key")
        .agg(F.sum(cents()).alias("revenue_cents"))
        .filter("revenue_cents > 0")
    )
    ranked = running_total(
        products, [desc("revenue_cents"), "product_key"], "revenue_cents"
    )
    scaled_prior_total = (col("running_total") - col("revenue_cents")).cast(
        "decimal(38)"
    ) * 100
    total = col("grand_total").cast("decimal(38)")
    abc_class = (
        when(scaled_prior_total < total * a_percent, "A")
        .when(scaled_prior_total < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_key",
        "revenue_cents",
        "position",
        (col("running_total") / col("grand_total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def revenue_quantiles(star: Star, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of finite order revenue per category and year.

    The estimates use mergeable quantile sketches, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("revenue", list(quantiles.values()), accuracy)
    return (
        star.sales("category", "year", "revenue")
        .filter(is_finite("revenue"))
        .groupBy("category", "year")
        .agg(
            count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles))
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
