"""Order validation rules and the functions that apply them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.winners import DELIVERY_PRECEDENCE, flag_latest_records
from tillhouse.storage.table import Table


class Rule(NamedTuple):
    """A validation rule: rows matching the SQL predicate ``fails`` are rejected with ``reason``.

    The predicate may reference any order column, as well as ``product_is_listed``.
    """

    reason: str
    fails: str


MISSING_CUSTOMER = Rule("missing_customer_id", "coalesce(trim(customer_id), '') = ''")
INVALID_QUANTITY = Rule("invalid_quantity", "coalesce(quantity, 0) < 1")
UNKNOWN_PRODUCT = Rule(
    "unknown_product", "product_id IS NOT NULL AND NOT product_is_listed"
)
MISSING_PRODUCT = Rule("missing_product_id", "product_id IS NULL")
MISSING_ORDER_ID = Rule("missing_order_id", "order_id IS NULL")
MISSING_DATE = Rule("missing_order_date", "order_date IS NULL")

# A row that passes the basic rules is clean. It must also be complete to be loaded into the fact table.
BASIC_RULES = (MISSING_CUSTOMER, INVALID_QUANTITY, UNKNOWN_PRODUCT)
COMPLETENESS_RULES = (MISSING_PRODUCT, MISSING_ORDER_ID, MISSING_DATE)
STRICT_RULES = BASIC_RULES + COMPLETENESS_RULES

# SQL predicates for filtering tagged orders.
IS_CLEAN = "reject_reason IS NULL"
IS_REJECTED = "reject_reason IS NOT NULL"
IS_COMPLETE = " AND ".join(f"NOT ({rule.fails})" for rule in COMPLETENESS_RULES)
IS_LOADABLE = f"{IS_CLEAN} AND {IS_COMPLETE}"

_PROBE_ROWS = 100


def with_product_listed_flag(
    orders: DataFrame,
    products: DataFrame,
    *,
    skewed_like: DataFrame | None = None,
    best_sellers: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``product_is_listed``, which is true if the row's ``product_id`` has an exact match in ``products``.

    With ``best_sellers``, orders for the top-selling products are not shuffled; see ``Lookup.favourites``.
    The same join adds the product columns in ``carry``, in which case ``products`` must have one row per product.
    """
    catalogue = (
        products.select("product_id", *carry)
        if carry
        else products.select("product_id").distinct()
    )
    lookup_df = catalogue.withColumn("_found", lit(True))
    joined_df = join_lookups(
        orders,
        [Lookup(lookup_df, ["product_id"], favourites=best_sellers)],
        skewed_like=skewed_like,
    )
    return joined_df.withColumn("product_is_listed", isnotnull("_found")).drop("_found")


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason of the first rule that a row fails, or null if it passes them all."""
    reasons = (when(expr(rule.fails), rule.reason) for rule in rules)
    return coalesce(*reasons, lit(None).cast("string"))


def tag_orders(
    orders: DataFrame,
    products: DataFrame,
    rules: Sequence[Rule] = BASIC_RULES,
    *,
    skewed_like: DataFrame | None = None,
    best_sellers: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``reject_reason`` to every order row: the reason of the first rule it fails, or null."""
    flagged_df = with_product_listed_flag(
        orders,
        products,
        skewed_like=skewed_like,
        best_sellers=best_sellers,
        carry=carry,
    )
    return flagged_df.withColumn("reject_reason", first_failure_reason(rules)).drop(
        "product_is_listed"
    )


def probe_for_loadable_order(
    orders: DataFrame, products: DataFrame, rules: Sequence[Rule] = BASIC_RULES
) -> bool:
    """Check a small sample for a loadable order, without a join.

    False is inconclusive; use ``tag_orders`` for a definite answer.
    """
    assumed_listed_df = orders.withColumn("product_is_listed", lit(True)).withColumn(
        "reject_reason", first_failure_reason(rules)
    )
    candidates = (
        assumed_listed_df.filter(IS_LOADABLE).select("product_id").take(_PROBE_ROWS)
    )
    return not products.filter(
        col("product_id").isin([row.product_id for row in candidates])
    ).isEmpty()


def tag_orders_strictly(
    orders: DataFrame,
    products: DataFrame,
    rules: Sequence[Rule] = STRICT_RULES,
    precedence: Sequence[str] = DELIVERY_PRECEDENCE,
) -> DataFrame:
    """Like ``tag_orders``, but only each order's latest passing row by ``precedence`` is clean.

    Its other passing rows are tagged ``duplicate_order_id``. With the strict rules, every clean row therefore
    becomes exactly one fact, and no row is dropped downstream without a recorded reason.
    """
    ranked_df = flag_latest_records(
        tag_orders(orders, products, rules), ["order_id", "reject_reason"], precedence
    )
    reason = coalesce("reject_reason", when(~col("is_latest"), "duplicate_order_id"))
    return ranked_df.withColumn("reject_reason", reason).drop("is_latest")


def split_orders(
    orders: DataFrame, products: DataFrame, rules: Sequence[Rule] = BASIC_RULES
) -> tuple[DataFrame, DataFrame]:
    """Return the clean rows unchanged, and the rejected rows with their ``reject_reason``."""
    tagged_df = tag_orders(orders, products, rules)
    return tagged_df.filter(IS_CLEAN).select(*orders.columns), tagged_df.filter(
        IS_REJECTED
    )


def split_and_store_orders(
    orders: DataFrame,
    products: DataFrame,
    folder: str,
    rules: Sequence[Rule] = BASIC_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_orders``, but write both parts to ``folder`` in a single scan of the orders and read them back."""
    table = Table(orders.sparkSession, folder, partition_by=["outcome"], gather=False)
    outcome = when(expr(IS_CLEAN), "clean").otherwise("rejected")
    table.overwrite(tag_orders(orders, products, rules).withColumn("outcome", outcome))
    return table.read_partition("clean").select(*orders.columns), table.read_partition(
        "rejected"
    ).drop("outcome")


def clean_orders(
    orders: DataFrame, products: DataFrame, rules: Sequence[Rule] = BASIC_RULES
) -> DataFrame:
    """Return the rows that pass all ``rules``."""
    return split_orders(orders, products, rules)[0]
