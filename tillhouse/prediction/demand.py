"""Daily demand forecasting per category."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from tillhouse.functions.dates import DateLike, as_date
from tillhouse.modelling.star import Star
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

# Both windows are whole weeks, so every weekday is equally represented.
_LEVEL_WINDOW_DAYS = 4 * 7
_SEASONALITY_WINDOW_DAYS = 52 * 7


def forecast_orders(star: Star, start: DateLike, horizon_days: int = 28) -> DataFrame:
    """Return forecast and actual daily orders per category for ``horizon_days`` days from ``start``.

    The forecast is the category's daily mean over the last four weeks, multiplied by a day-of-week
    seasonal index from the last year. Seasonality is pooled across categories to avoid overfitting
    small ones. The forecast uses only sales before ``start``.
    """
    start = as_date(start)
    daily_orders = stage(
        star.sales("category", "order_date").groupBy("category", "order_date").count()
    )
    history = daily_orders.filter(col("order_date") < start)

    def sum_trailing_orders(window_days: int) -> Column:
        return F.sum(
            when(
                col("order_date") >= start - timedelta(window_days), col("count")
            ).otherwise(0)
        )

    weekday_counts = dict(
        history.groupBy(F.weekday("order_date"))
        .agg(sum_trailing_orders(_SEASONALITY_WINDOW_DAYS))
        .collect()
    )
    smoothed_counts = [weekday_counts.get(weekday, 0) + 1 for weekday in range(7)]
    seasonal_index = lit(
        [7 * count / sum(smoothed_counts) for count in smoothed_counts]
    )

    forecast_dates = sequence(lit(start), lit(start + timedelta(horizon_days - 1)))
    return (
        history.groupBy("category")
        .agg(
            (sum_trailing_orders(_LEVEL_WINDOW_DAYS) / _LEVEL_WINDOW_DAYS).alias(
                "level"
            )
        )
        .withColumn("order_date", explode(forecast_dates))
        .transform(lookup, daily_orders, ["category", "order_date"], nulls_match=True)
        .select(
            "category",
            "order_date",
            coalesce("count", lit(0)).alias("actual_orders"),
            (col("level") * seasonal_index[F.weekday("order_date")]).alias(
                "forecast_orders"
            ),
        )
    )
