"""Builders for small DataFrames of synthetic orders, products and facts. Tests set only the fields they need."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.operators.literals import literal_rows

HOSE = ("P1", "Hose", "Garden", 10.0)
SAW = ("P2", "Saw", "Tools", 25.0)
KITE = ("P3", "Kite", "Toys", 4.0)

ORDER_HEADER = ",".join(schemas.ORDER.names)
PRODUCT_HEADER = ",".join(schemas.PRODUCT.names)


class Order(NamedTuple):
    """An order feed row with valid defaults."""

    order_id: int | None
    customer_id: str | None = "C1"
    customer_city: str | None = "Leeds"
    product_id: str | None = "P1"
    quantity: int | None = 1
    order_date: date | None = date(2026, 1, 5)
    received_at: datetime = datetime(2026, 1, 5, 12)
    feed_seq: int | None = None


class Fact(NamedTuple):
    """A row of a fact batch."""

    order_id: int
    product_key: int = 1
    customer_key: int = 1
    date_key: int = 1
    quantity: int = 1
    revenue: float | None = 10.0
    load_date: date = date(2026, 1, 1)
    feed_seq: int = 1


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    return literal_rows(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def make_order_feed(spark: SparkSession, *orders: Order) -> DataFrame:
    """Build an order feed. A missing ``feed_seq`` defaults to the order's 1-based position."""
    sequenced_orders = (
        order._replace(feed_seq=order.feed_seq or position)
        for position, order in enumerate(orders, 1)
    )
    return make_df(spark, schemas.ORDER_FEED, sequenced_orders)


def make_product_catalogue(spark: SparkSession, *products: tuple) -> DataFrame:
    """Build a product catalogue from the given products, defaulting to ``HOSE`` and ``SAW``."""
    return make_df(spark, schemas.PRODUCT, products or (HOSE, SAW))


def batch(spark: SparkSession, *facts: Fact) -> DataFrame:
    return make_df(spark, schemas.FACT_FEED, facts)
