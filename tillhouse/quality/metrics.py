"""Data quality metrics per batch. A batch is the set of rows that share a ``load_date``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillhouse.quality.rules import (
    BASIC_RULES,
    IS_LOADABLE,
    IS_REJECTED,
    Rule,
    first_failure_reason,
    with_product_listed_flag,
)

ALERT_THRESHOLD = 0.05

# Reasons a row is excluded from the fact table, in the order a load checks them.
_EXCLUSION_RULES = (
    Rule("rejected_rows", IS_REJECTED),
    Rule("no_id_rows", "order_id IS NULL"),
    Rule("no_product_rows", "product_id IS NULL"),
    Rule("no_date_rows", "order_date IS NULL"),
)


def with_alert(counts: DataFrame, threshold: float) -> DataFrame:
    """Add ``rejection_rate`` and an ``alert`` flag that is true when the rate is strictly above ``threshold``."""
    rate = col("rejected_rows") / col("total_rows")
    return counts.withColumns({"rejection_rate": rate, "alert": rate > threshold})


def batch_metrics(
    validated_df: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return each batch's row counts, reject counts by reason, rejection rate and alert flag."""
    is_rejected = expr(IS_REJECTED)
    row_count = col("count")
    reason_counts = collect_list(when(is_rejected, struct("reject_reason", row_count)))
    counts = (
        validated_df.groupBy("load_date", "reject_reason")
        .count()
        .groupBy("load_date")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(when(is_rejected, 0).otherwise(row_count)).alias("clean_rows"),
            F.sum(when(is_rejected, row_count).otherwise(0)).alias("rejected_rows"),
            map_from_entries(sort_array(reason_counts)).alias("reason_counts"),
        )
    )
    return with_alert(counts, threshold)


def summarise_reject_reasons(
    orders: DataFrame, products: DataFrame, rules: Sequence[Rule] = BASIC_RULES
) -> DataFrame:
    """Count rejected and failing rows per batch and rule. Failing rows include those an earlier rule rejected."""
    rule_counts = [
        struct(
            lit(rule.reason).alias("reject_reason"),
            count_if(first_failure_reason(rules) == rule.reason).alias("rejected_rows"),
            count_if(expr(rule.fails)).alias("failing_rows"),
        )
        for rule in rules
    ]
    return (
        with_product_listed_flag(orders, products)
        .groupBy("load_date")
        .agg(count("*").alias("total_rows"), array(*rule_counts).alias("tallies"))
        .select("load_date", "total_rows", inline("tallies"))
        .filter(col("failing_rows") > 0)
        .withColumn("batch_share", col("rejected_rows") / col("total_rows"))
        .drop("total_rows")
    )


def detect_reject_spikes(
    validated_df: DataFrame, baseline_days: int = 14, factor: int = 2
) -> DataFrame:
    """Flag batches whose rejection rate exceeds ``factor`` times the rate over the preceding ``baseline_days``."""
    # The unpartitioned window is safe because it holds only one row per calendar day.
    baseline_window = Window.orderBy(unix_date("load_date")).rangeBetween(
        -baseline_days, -1
    )
    row_count = col("rows")
    reject_count = col("rejects")
    baseline_rows = F.sum(row_count).over(baseline_window)
    baseline_rejects = F.sum(reject_count).over(baseline_window)
    # Cross-multiply in decimal(38) to compare the rates without rounding or overflow.
    is_spike = (
        reject_count.cast("decimal(38)") * baseline_rows
        > baseline_rejects.cast("decimal(38)") * row_count * factor
    )
    return (
        validated_df.groupBy("load_date")
        .agg(count("*").alias("rows"), count("reject_reason").alias("rejects"))
        .select(
            "load_date",
            (reject_count / row_count).alias("rejection_rate"),
            (baseline_rejects / baseline_rows).alias("baseline_rate"),
            coalesce(is_spike, lit(False)).alias("spike"),
        )
    )


def reconcile_batches(validated_df: DataFrame) -> DataFrame:
    """Break each batch's row count down into excluded (by reason), superseded and loaded rows.

    Each order is loaded once, from its latest loadable row, and counts towards that row's batch.
    """
    exclusion_reasons = [rule.reason for rule in _EXCLUSION_RULES]
    read_counts = (
        validated_df.withColumn("loss", first_failure_reason(_EXCLUSION_RULES))
        .groupBy("load_date")
        .agg(
            count("*").alias("read_rows"),
            *(
                count_if(col("loss") == reason).alias(reason)
                for reason in exclusion_reasons
            ),
            count_if(isnull("loss")).alias("loadable_rows"),
        )
    )
    loaded_counts = (
        validated_df.filter(IS_LOADABLE)
        .groupBy("order_id")
        .agg(max_by("load_date", "feed_seq").alias("load_date"))
        .groupBy("load_date")
        .count()
    )
    loaded_rows = coalesce("count", lit(0))
    return read_counts.join(loaded_counts, "load_date", "left").select(
        "load_date",
        "read_rows",
        *exclusion_reasons,
        (col("loadable_rows") - loaded_rows).alias("superseded_rows"),
        loaded_rows.alias("loaded_rows"),
    )
