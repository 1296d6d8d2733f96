"""Audit and repair integrity violations in SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from tillhouse.functions.dates import epoch_day
from tillhouse.history.versions import Scd2Config


def audit_history(history: DataFrame, business_key: str) -> DataFrame:
    """Return one row per business key with integrity violations, with a count or flag for each type.

    A valid history has exactly one current version, which is also its only open-ended one, and has
    no gaps or overlaps. Versions are pre-aggregated by effective date before being compared, so the
    window size for a hot key is bounded by its number of distinct dates.
    """
    start = epoch_day("effective_date")
    end = epoch_day("expiry_date")
    count_conditions = {
        "current_versions": col("is_current"),
        "flag_mismatches": col("is_current") != isnull("expiry_date"),
        "empty_versions": end == start,
        "reversed_versions": end < start,
    }
    daily_stats = history.groupBy(business_key, "effective_date").agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        count_if(end > start).alias("opened"),
        F.max(when(end > start, end)).alias("reach"),
    )
    prior_days = (
        Window.partitionBy(business_key)
        .orderBy("effective_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = col("opened")
    covered_until = col("covered_until")
    return (
        daily_stats.withColumn(
            "covered_until", coalesce(F.max("reach").over(prior_days), start)
        )
        .groupBy(business_key)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            bool_or((opened > 1) | ((opened > 0) & (start < covered_until))).alias(
                "has_overlap"
            ),
            bool_or((opened > 0) & (start > covered_until)).alias("has_gap"),
        )
        .filter(
            "current_versions != 1 OR flag_mismatches + empty_versions + reversed_versions > 0"
            " OR has_overlap OR has_gap"
        )
    )


def repair_history(history: DataFrame, config: Scd2Config) -> DataFrame:
    """Recompute ``expiry_date`` and ``is_current`` so that each version expires when the next one takes effect.

    No version is dropped, because facts reference surrogate keys. Among versions with the same
    effective date, the highest surrogate key gets the validity period and the rest become zero-length.
    Empty or reversed versions also end up zero-length, unless their business key has no other
    versions. Rows with a null business key are left unchanged.
    """
    key = config.business_key
    surrogate_key = config.surrogate_key
    has_duration = (epoch_day("effective_date") < epoch_day("expiry_date")).alias(
        "_covers"
    )
    periods = (
        history.groupBy(key, "effective_date", has_duration)
        .agg(F.max(surrogate_key).alias(surrogate_key))
        .withColumn("_any_covers", bool_or("_covers").over(Window.partitionBy(key)))
        .filter("_covers OR NOT _any_covers")
        .select(
            surrogate_key,
            lead("effective_date").over(config.in_date_order()).alias("_next_start"),
        )
        .withColumn("_takes_period", lit(True))
    )
    has_key = isnotnull(key)
    expiry = when(col("_takes_period"), col("_next_start")).otherwise(
        col("effective_date")
    )
    repaired_cols = {"expiry_date": expiry, "is_current": expiry.isNull()}
    return (
        history.join(periods, surrogate_key, "left")
        .withColumns(
            {
                name: when(has_key, value).otherwise(col(name))
                for name, value in repaired_cols.items()
            }
        )
        .select(*history.columns)
    )
