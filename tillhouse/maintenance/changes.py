"""Build a change data feed from upserts and use it to incrementally refresh the category summary."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.functions.compare import all_null_safe_equal
from tillhouse.functions.money import cents
from tillhouse.operators.joins import lookup
from tillhouse.operators.winners import get_latest_records

FACT_VALUE_COLUMNS = [name for name in schemas.FACT.names if name != "order_id"]


def change_type() -> Column:
    """Classify a row as ``insert``, ``update`` or ``unchanged`` by comparing its ``old`` and ``new`` structs.

    ``old`` is null if the row did not exist before.
    """
    is_unchanged = all_null_safe_equal(
        (col("old")[name], col("new")[name]) for name in FACT_VALUE_COLUMNS
    )
    return (
        when(isnull("old"), "insert")
        .when(is_unchanged, "unchanged")
        .otherwise("update")
    )


def as_change_feed(pairs: DataFrame) -> DataFrame:
    """Flatten ``old`` and ``new`` structs into ``old_*`` and ``new_*`` columns, keeping only inserts and updates."""
    value_cols = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in FACT_VALUE_COLUMNS
    )
    changes_df = pairs.select(
        "load_date", "order_id", change_type().alias("change_type"), *value_cols
    )
    return changes_df.filter(col("change_type") != "unchanged")


def build_change_feed(facts_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the change feed from upserting ``batches_df`` into ``facts_df`` in ``load_date`` order.

    All batches are processed in a single pass, and only the affected fact rows are sorted.
    """
    affected_df = facts_df.join(
        batches_df.select("order_id").distinct(), "order_id", "left_semi"
    )
    return (
        get_latest_records(batches_df, ["order_id", "load_date"])
        .unionByName(affected_df, allowMissingColumns=True)
        .select("load_date", "order_id", struct(*FACT_VALUE_COLUMNS).alias("new"))
        .withColumn(
            "old", lag("new").over(Window.partitionBy("order_id").orderBy("load_date"))
        )
        .filter(isnotnull("load_date"))
        .transform(as_change_feed)
    )


def category_summary(facts_df: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate order count, quantity and revenue in cents by category over all facts."""
    return _aggregate_totals(
        _signed_entries_by_category(facts_df.withColumn("orders", lit(1)), products)
    )


def refresh_summary(
    summary_df: DataFrame, changes_df: DataFrame, products: DataFrame
) -> DataFrame:
    """Incrementally apply ``changes_df`` to a ``category_summary`` by adding new values and subtracting old ones.

    All measures are integers, so the result exactly matches a full recomputation.
    """

    def build_delta(side: str, order_delta: Column) -> Column:
        value_cols = (
            col(f"{side}_{name}").alias(name)
            for name in ("product_key", "quantity", "revenue")
        )
        return struct(*value_cols, order_delta.alias("orders"))

    retraction = when(col("change_type") == "update", -1)
    deltas_df = changes_df.select(
        inline(array(build_delta("new", lit(1)), build_delta("old", retraction)))
    )
    return _aggregate_totals(
        summary_df.unionByName(
            _signed_entries_by_category(deltas_df.filter(isnotnull("orders")), products)
        )
    )


def _signed_entries_by_category(
    entries_df: DataFrame, products: DataFrame
) -> DataFrame:
    sign = col("orders").cast("bigint")
    signed_df = entries_df.select(
        "product_key",
        "orders",
        (sign * col("quantity")).alias("quantity"),
        (sign * cents()).alias("revenue_cents"),
    )
    return lookup(
        signed_df, products.select("product_key", "category"), ["product_key"], "inner"
    ).drop("product_key")


def _aggregate_totals(entries_df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("orders", "quantity", "revenue_cents"))
    return entries_df.groupBy("category").agg(*sums).filter(col("orders") > 0)
