"""Build sales facts from orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.money import line_revenue
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.winners import get_latest_records

CUSTOMER_CITY_JOIN_KEYS = ("customer_id", "city")
CUSTOMER_JOIN_KEYS = ("customer_id",)

# Product key and unit price columns on orders that have already been joined to the product dimension.
PRICING_COLUMNS = ("_product_key", "_unit_price")


def has_pricing_columns(orders: DataFrame) -> bool:
    """Return whether ``orders`` contains all of the ``PRICING_COLUMNS``."""
    return all(name in orders.columns for name in PRICING_COLUMNS)


def build_facts(
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    customer_join_keys: Sequence[str] = CUSTOMER_CITY_JOIN_KEYS,
    passthrough_cols: Sequence[str] = (),
    *,
    skewed_like: DataFrame | None = None,
    best_sellers: bool = False,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Replace the orders' business keys with the dimensions' surrogate keys, and compute revenue.

    An order produces one fact per matching dimension row, and none if any dimension has no match.
    Joining on ``CUSTOMER_JOIN_KEYS`` to a dimension of customer and city pairs therefore duplicates an
    order for each of its customer's cities; the default join keys never do. The order columns in
    ``passthrough_cols`` are included in the output. If ``orders`` is expensive to compute, pass its source
    rows as ``skewed_like``. With ``best_sellers``, the orders are scanned twice, and those for the
    best-selling products skip the shuffle in the price lookup; see ``Lookup.favourites``. Orders that
    already have the ``PRICING_COLUMNS`` are not joined to ``products`` again.

    If ``precedence`` is given, only the highest-ranked row per order ID can produce a fact.
    Deduplication runs last, when the rows are narrowest.
    """
    dimension_cols = {
        "city": col("customer_city"),
        "date": col("order_date").cast("date"),
    }
    required_cols = dict.fromkeys(
        ["order_id", *customer_join_keys, "date", "quantity", *passthrough_cols]
    )
    rank_aliases = {
        name: f"_rank_{index}"
        for index, name in enumerate(precedence)
        if name not in required_cols
    }
    derived_cols = [col(name).alias(alias) for name, alias in rank_aliases.items()]
    # A row with no dimension match must still supersede older rows for the same order.
    join_type = "left" if precedence else "inner"
    if has_pricing_columns(orders):
        product_key, unit_price = map(col, PRICING_COLUMNS)
        derived_cols += [
            product_key.alias("product_key"),
            unit_price.alias("unit_price"),
        ]
        price_lookups = []
    else:
        required_cols.setdefault("product_id")
        prices_df = products.select("product_id", "product_key", "unit_price")
        price_lookups = [
            Lookup(prices_df, ["product_id"], join_type, favourites=best_sellers)
        ]
    # The customer join can fan out, so it runs after the product join, the only other one that may need a shuffle.
    joined_df = join_lookups(
        orders.withColumns(dimension_cols).select(*required_cols, *derived_cols),
        [
            *price_lookups,
            Lookup(
                customers.select(*customer_join_keys, "customer_key"),
                customer_join_keys,
                join_type,
                nulls_match=True,
            ),
            Lookup(dates.select("date", "date_key"), ["date"], join_type),
        ],
        skewed_like=(
            None if skewed_like is None else skewed_like.withColumns(dimension_cols)
        ),
    )
    facts_df = joined_df.withColumn("revenue", line_revenue())
    if precedence:
        latest_df = get_latest_records(
            facts_df,
            ["order_id"],
            [rank_aliases.get(name, name) for name in precedence],
        )
        facts_df = latest_df.dropna(subset=["product_key", "customer_key", "date_key"])
    return facts_df.select(*schemas.FACT.names, *passthrough_cols)
