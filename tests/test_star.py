"""Tests for star schema dimensions, surrogate keys and facts."""

from pyspark.sql.functions import col

from tests.builders import (
    HOSE,
    KITE,
    SAW,
    Order,
    make_product_catalogue,
    make_order_feed,
    make_df,
)
from tests.support import collect_multiset, day, collect_dict, get_physical_plan
from tillhouse import schemas
from tillhouse.modelling import dimensions
from tillhouse.modelling.facts import CUSTOMER_JOIN_KEYS
from tillhouse.modelling.star import build_star, read_star

ORDERS = (
    Order(1, "C2", "York", "P2", 2, day("2026-02-01")),
    Order(2, "C1", "Leeds", "P1", 3),
    Order(3, "C1", None, "P1", 1),
    Order(4, "C1", "Leeds", "P1", 1),
)


def test_builds_contiguous_surrogate_keys_and_one_fact_per_order(each_session):
    orders_df = make_order_feed(each_session, *ORDERS)
    star = build_star(
        orders_df, orders_df, make_product_catalogue(each_session, SAW, HOSE)
    )
    assert collect_multiset(star.products) == {(1, *HOSE): 1, (2, *SAW): 1}
    assert collect_multiset(star.customers) == {
        (1, "C1", None): 1,
        (2, "C1", "Leeds"): 1,
        (3, "C2", "York"): 1,
    }
    assert collect_multiset(star.dates) == {
        (1, day("2026-01-05"), 2026, 1, 5): 1,
        (2, day("2026-02-01"), 2026, 2, 1): 1,
    }
    assert collect_dict(star.facts, *schemas.FACT.names) == {
        1: (2, 3, 2, 2, 50.0),
        2: (1, 2, 1, 3, 30.0),
        3: (1, 1, 1, 1, 10.0),
        4: (1, 2, 1, 1, 10.0),
    }


def test_join_on_customer_id_only_fans_out_orders_per_city(spark):
    orders_df = make_order_feed(spark, *ORDERS).withColumn(
        "order_date", col("order_date").cast("string")
    )
    facts_df = build_star(
        orders_df, orders_df, make_product_catalogue(spark), CUSTOMER_JOIN_KEYS
    ).facts
    assert collect_multiset(facts_df, "order_id") == {
        (1,): 1,
        (2,): 2,
        (3,): 2,
        (4,): 2,
    }


def test_refresh_preserves_surrogate_keys_and_assigns_none_on_rerun(spark):
    existing_df = make_df(
        spark, schemas.DIM_PRODUCT, [(4, "P2", "Old saw", "Tools", 20.0), (9, *KITE)]
    )
    refreshed_df = dimensions.refresh_products(
        existing_df, make_product_catalogue(spark)
    )
    assert collect_multiset(refreshed_df) == {
        (4, *SAW, False): 1,
        (9, *KITE, False): 1,
        (10, *HOSE, True): 1,
    }
    rerun_df = dimensions.refresh_products(
        refreshed_df.drop("is_new"), make_product_catalogue(spark)
    )
    assert collect_dict(rerun_df, "product_key", "is_new") == {
        4: False,
        9: False,
        10: False,
    }


def test_report_scans_only_required_dimensions_and_columns(spark, sample_dir):
    plan = get_physical_plan(read_star(spark, sample_dir).sales("category", "revenue"))
    read_schemas = sorted(
        line.split("ReadSchema: ")[1]
        for line in plan.splitlines()
        if "FileScan" in line
    )
    assert read_schemas == [
        "struct<product_key:bigint,category:string>",
        "struct<product_key:bigint,revenue:double>",
    ]
