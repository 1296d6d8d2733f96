"""Audit daily high-water mark loads: the rows they ingest and the late-arriving rows they miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.quality.rules import IS_CLEAN, IS_LOADABLE


def build_high_water_mark_history(validated_df: DataFrame) -> DataFrame:
    """Return the high-water mark before and after each batch, with counts of ingested and skipped rows."""
    return (
        _with_daily_high_water_marks(validated_df)
        .groupBy("load_date", "mark_before", "mark_after")
        .agg(
            count_if("taken").alias("new_rows"),
            count_if(~col("taken")).alias("skipped_rows"),
            count_if(isnull("order_id")).alias("null_id_rows"),
        )
    )


def find_missed_orders(validated_df: DataFrame) -> DataFrame:
    """Return orders whose latest loadable row arrived with an id at or below that day's high-water mark.

    Upserting them makes the incremental loads match a full rebuild. ``action`` is ``update`` if an
    earlier row of the order was loaded, and ``insert`` otherwise.
    """
    non_key_columns = [name for name in schemas.ORDER.names if name != "order_id"]
    return (
        _with_daily_high_water_marks(validated_df)
        .filter(IS_LOADABLE)
        .groupBy("order_id")
        .agg(
            # Ingested rows, the vast majority, carry a null payload through the aggregation.
            max_by(when(~col("taken"), struct(*non_key_columns)), "feed_seq").alias(
                "missed"
            ),
            when(bool_or("taken"), "update").otherwise("insert").alias("action"),
        )
        .filter(isnotnull("missed"))
        .select("order_id", "missed.*", "action")
    )


def _with_daily_high_water_marks(validated_df: DataFrame) -> DataFrame:
    """Add each day's ``mark_before`` and ``mark_after``, and a ``taken`` flag for ids above ``mark_before``."""
    # The unpartitioned window and the broadcast are safe because both hold only one row per calendar day.
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        validated_df.groupBy("load_date")
        .agg(F.max(when(expr(IS_CLEAN), col("order_id"))).alias("highest"))
        .withColumn(
            "mark_before", greatest(F.max("highest").over(prior_days_window), lit(0))
        )
        .select(
            "load_date",
            "mark_before",
            greatest("mark_before", "highest").alias("mark_after"),
        )
    )
    return validated_df.join(broadcast(high_water_marks), "load_date").withColumn(
        "taken", col("order_id") > col("mark_before")
    )
