"""Build and extend the product, customer and date dimensions.

Surrogate keys are dense and assigned in business key order, with nulls first. Extending a
dimension assigns keys only to new members, so existing keys remain stable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    equal_null,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from tillhouse import schemas
from tillhouse.functions.dates import year_and_month
from tillhouse.operators.joins import lookup, unseen
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.numbering import highest, add_row_numbers
from tillhouse.operators.winners import DELIVERY_PRECEDENCE, get_latest_records

# Maps each product attribute to the flag column that marks a change in it.
PRODUCT_CHANGE_FLAGS = {
    "product_name": "renamed",
    "category": "recategorised",
    "unit_price": "repriced",
}


def deduplicate_catalogue(
    products: DataFrame, precedence: Sequence[str] = DELIVERY_PRECEDENCE
) -> DataFrame:
    """Return the latest record for each non-null ``product_id``, as ranked by ``precedence``."""
    valid_df = products.filter(isnotnull("product_id"))
    return get_latest_records(valid_df, ["product_id"], precedence).select(
        *schemas.PRODUCT.names
    )


def select_customer_cities(orders: DataFrame) -> DataFrame:
    """Select the ``customer_id`` and ``city`` of each order."""
    return orders.select("customer_id", col("customer_city").alias("city"))


def select_order_dates(orders: DataFrame) -> DataFrame:
    """Select the ``date`` of each order, with its year, month and day."""
    return with_calendar_parts(
        orders.select(col("order_date").cast("date").alias("date"))
    )


def collect_epoch_days(date_col: Column) -> Column:
    """Collect the distinct non-null dates as days since the Unix epoch. The date range bounds the result size."""
    return collect_set(unix_date(date_col.cast("date")))


def epoch_days_to_order_dates(
    spark: SparkSession, epoch_days: Sequence[int]
) -> DataFrame:
    """Return one ``order_date`` row for each value in ``epoch_days``, as produced by ``collect_epoch_days``."""
    epoch_days_df = literal_rows(
        spark, [(day,) for day in epoch_days], schemas.build_schema(day=schemas.INT)
    )
    return epoch_days_df.select(
        date_from_unix_date("day").alias("order_date")
    ).coalesce(1)


def with_calendar_parts(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` columns derived from ``date``."""
    return df.withColumns({**year_and_month("date"), "day": F.day("date")})


def product_dimension(catalogue: DataFrame) -> DataFrame:
    """Build the product dimension by adding a surrogate ``product_key`` to the catalogue."""
    return add_row_numbers(catalogue, ["product_id"], "product_key")


def customer_pair_dimension(orders: DataFrame) -> DataFrame:
    """Build a dimension with one row per customer and city, keyed by ``customer_key``."""
    return add_row_numbers(
        select_customer_cities(orders).distinct(),
        ["customer_id", "city"],
        "customer_key",
    )


def build_customer_dimension(orders: DataFrame) -> DataFrame:
    """Build a dimension with one row per customer, using the latest order's city, so joins do not fan out."""
    customers_df = (
        orders.groupBy("customer_id", "customer_city")
        .agg(F.max(struct("order_date", "feed_seq")).alias("last_seen"))
        .groupBy("customer_id")
        .agg(
            max_by("customer_city", "last_seen").alias("city"),
            count("customer_city").alias("cities_seen"),
        )
    )
    return add_row_numbers(customers_df, ["customer_id"], "customer_key")


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build a dimension with one row per order date, keyed by ``date_key``."""
    return add_row_numbers(select_order_dates(orders).distinct(), ["date"], "date_key")


def build_new_members(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    business_keys: Sequence[str],
    surrogate_key: str,
    after: int,
) -> DataFrame:
    """Return deduplicated incoming rows with new ``business_keys``, each with a ``surrogate_key`` above ``after``."""
    return add_row_numbers(
        unseen(incoming_df, existing_df, business_keys),
        business_keys,
        surrogate_key,
        after,
    )


def compare_catalogue(existing_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the products that differ between the catalogue and the existing dimension, one row per key.

    ``change`` is ``new``, ``delisted`` or ``changed``. The ``renamed``, ``recategorised`` and
    ``repriced`` flags show which attributes changed, using null-safe comparison.
    """
    listings_df = catalogue.select(
        "product_id", struct(*PRODUCT_CHANGE_FLAGS).alias("listing")
    )
    is_listed = isnotnull("listing")
    change_flags = {
        flag: is_listed & ~equal_null(name, f"listing.{name}")
        for name, flag in PRODUCT_CHANGE_FLAGS.items()
    }
    changed_df = (
        lookup(existing_df.filter(isnotnull("product_id")), listings_df, ["product_id"])
        .withColumns(change_flags)
        .withColumn(
            "change",
            when(~is_listed, "delisted").when(greatest(*change_flags), "changed"),
        )
        .filter(isnotnull("change"))
        .select("product_id", "product_key", "change", *change_flags)
    )
    new_ids_df = unseen(catalogue.select("product_id"), existing_df, ["product_id"])
    added_df = new_ids_df.withColumns(
        {"change": lit("new"), **dict.fromkeys(change_flags, lit(False))}
    )
    return changed_df.unionByName(added_df, allowMissingColumns=True)


def refresh_products(existing_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the product dimension updated from the catalogue (SCD Type 1), flagging added products with ``is_new``.

    All existing keys are retained, even for delisted products, because facts still reference them.
    """
    attributes = struct(*PRODUCT_CHANGE_FLAGS)
    updated_df = (
        lookup(
            existing_df,
            catalogue.select("product_id", attributes.alias("listed")),
            ["product_id"],
        )
        .select(
            "product_key", "product_id", coalesce("listed", attributes).alias("values")
        )
        .select("product_key", "product_id", "values.*", lit(False).alias("is_new"))
    )
    added_df = build_new_members(
        existing_df,
        catalogue,
        ["product_id"],
        "product_key",
        after=highest(existing_df, "product_key"),
    )
    return updated_df.unionByName(added_df.withColumn("is_new", lit(True)))
