"""Tests for validation rules, batch metrics, the quarantine table and audits."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import concat, lit

from tests.builders import (
    HOSE,
    KITE,
    Order,
    make_product_catalogue,
    make_order_feed,
    make_df,
)
from tests.support import (
    Outage,
    collect_multiset,
    fail_first_calls,
    collect_dict,
    count_shuffled_rows,
    count_column_scans,
    settings,
)
from tillhouse import schemas
from tillhouse.functions.dates import arrival_date
from tillhouse.quality.audits import find_missing_id_ranges
from tillhouse.quality.metrics import batch_metrics
from tillhouse.quality.quarantine import quarantine_new_rejects, replay_quarantine
from tillhouse.quality.rules import (
    BASIC_RULES,
    Rule,
    split_orders,
    split_and_store_orders,
    tag_orders,
    tag_orders_strictly,
)
from tillhouse.storage.staging import staging_scope
from tillhouse.storage.mark import is_above_mark
from tillhouse.storage.table import Table


def test_reject_reason_is_first_failed_rule(each_session):
    expected_reasons = {
        Order(1): None,
        Order(2, customer_id=None): "missing_customer_id",
        Order(3, customer_id=""): "missing_customer_id",
        Order(4, customer_id="  ", quantity=0, product_id="P9"): "missing_customer_id",
        Order(5, customer_id="\t"): None,
        Order(6, quantity=0, product_id="P9"): "invalid_quantity",
        Order(7, quantity=-5): "invalid_quantity",
        Order(8, quantity=None): "invalid_quantity",
        Order(9, product_id="P9"): "unknown_product",
        Order(10, product_id="p1"): "unknown_product",
        Order(None, product_id=None, order_date=None): None,
    }
    products_df = make_product_catalogue(
        each_session, HOSE, HOSE, (None, "No id", "Garden", 1.0)
    )
    tagged_df = tag_orders(
        make_order_feed(each_session, *expected_reasons), products_df
    )
    assert collect_dict(tagged_df, "order_id", "reject_reason") == {
        order.order_id: reason for order, reason in expected_reasons.items()
    }


def test_split_preserves_all_rows_and_adds_reason_only_to_rejects(spark):
    orders_df = make_order_feed(
        spark, Order(1, feed_seq=1), Order(1, feed_seq=1), Order(2, quantity=0)
    )
    valid_df, rejected_df = split_orders(orders_df, make_product_catalogue(spark))
    assert valid_df.columns == orders_df.columns
    assert collect_multiset(rejected_df, "order_id", "reject_reason") == {
        (2, "invalid_quantity"): 1
    }
    assert collect_multiset(valid_df) + collect_multiset(
        rejected_df, *orders_df.columns
    ) == collect_multiset(orders_df)


def test_empty_catalogue_rejects_orders_as_unknown_product(each_session):
    tagged_df = tag_orders(
        make_order_feed(each_session, Order(1)),
        make_df(each_session, schemas.PRODUCT, []),
    )
    assert collect_multiset(tagged_df, "reject_reason") == {("unknown_product",): 1}


def test_custom_rules_apply_in_order(spark):
    rules = (Rule("bulk_order", "quantity > 100"), *BASIC_RULES)
    orders_df = make_order_feed(
        spark, Order(1, quantity=500, customer_id=""), Order(2, quantity=None)
    )
    reasons = collect_dict(
        tag_orders(orders_df, make_product_catalogue(spark), rules),
        "order_id",
        "reject_reason",
    )
    assert reasons == {1: "bulk_order", 2: "invalid_quantity"}


@pytest.mark.parametrize("broadcast_limit", ["20k", "10m"])
def test_tagging_validates_rows_at_read_time_regardless_of_broadcast_threshold(
    spark, tmp_path, broadcast_limit
):
    products_df = spark.range(100_000).select(
        concat(lit("P"), "id").alias("product_id")
    )
    source_path = tmp_path / "orders"
    source_path.write_text("1,C1,Leeds,P1,1,2026-01-05\n2,C1,Leeds,P2,1,2026-01-05")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        with staging_scope(spark):
            tagged_df = tag_orders(
                spark.read.csv(str(source_path), schemas.ORDER), products_df
            )
        source_path.write_text(source_path.read_text().replace("P2", "XX"))
        assert collect_dict(tagged_df, "order_id", "reject_reason") == {
            1: None,
            2: "unknown_product",
        }


def test_materialised_split_matches_lazy_split(spark, folder):
    orders_df = make_order_feed(spark, Order(1), Order(2, quantity=0), Order(None))
    for stored_df, lazy_df in zip(
        split_and_store_orders(orders_df, make_product_catalogue(spark), folder),
        split_orders(orders_df, make_product_catalogue(spark)),
    ):
        assert (stored_df.columns, collect_multiset(stored_df)) == (
            lazy_df.columns,
            collect_multiset(lazy_df),
        )


def test_strict_tagging_keeps_one_valid_row_per_order(spark):
    duplicates = [Order(1, feed_seq=2)] * 40
    orders_df = make_order_feed(
        spark, Order(1, feed_seq=1), *duplicates, Order(1, quantity=0, feed_seq=3)
    )
    assert collect_multiset(
        tag_orders_strictly(orders_df, make_product_catalogue(spark)),
        "feed_seq",
        "reject_reason",
    ) == {
        (1, "duplicate_order_id"): 1,
        (2, None): 1,
        (2, "duplicate_order_id"): 39,
        (3, "invalid_quantity"): 1,
    }


@pytest.mark.parametrize(("threshold", "alert"), [(0.05, False), (0.049, True)])
def test_batch_metrics_alert_only_when_rejection_rate_exceeds_threshold(
    spark, threshold, alert
):
    orders_df = make_order_feed(
        spark, Order(0, quantity=0), *map(Order, range(1, 20))
    ).withColumn("load_date", arrival_date())
    (metrics,) = batch_metrics(
        tag_orders(orders_df, make_product_catalogue(spark)), threshold
    ).collect()
    assert (metrics.rejection_rate, metrics.alert, metrics.reason_counts) == (
        0.05,
        alert,
        {"invalid_quantity": 1},
    )


def test_quarantine_skips_previously_quarantined_rows(spark, folder):
    quarantine = Table(spark, folder, partition_by=["reject_reason"])
    first_batch = [
        Order(None, quantity=0, feed_seq=1),
        *[Order(2, customer_id=None, feed_seq=2)] * 2,
    ]
    for orders in (first_batch, [*first_batch, Order(3, quantity=0)]):
        quarantine_new_rejects(
            quarantine,
            tag_orders(make_order_feed(spark, *orders), make_product_catalogue(spark)),
        )
    assert collect_multiset(quarantine.read(), "order_id") == {
        (None,): 1,
        (2,): 2,
        (3,): 1,
    }


def test_replay_releases_rows_exactly_once_after_partial_failure(
    spark, folder, monkeypatch
):
    quarantine = Table(spark, f"{folder}/quarantine")
    clean_table = Table(spark, f"{folder}/clean", partition_by=["release"])
    quarantine.append(
        tag_orders(
            make_order_feed(spark, Order(1, product_id="P3"), Order(2, quantity=0)),
            make_product_catalogue(spark),
        )
    )
    monkeypatch.setattr(quarantine, "commit", fail_first_calls(quarantine.commit))
    with pytest.raises(Outage):
        replay_quarantine(quarantine, clean_table, make_product_catalogue(spark, KITE))
    for _ in range(2):
        replay_quarantine(quarantine, clean_table, make_product_catalogue(spark, KITE))
    assert collect_multiset(clean_table.read(), "order_id") == {(1,): 1}
    assert collect_multiset(quarantine.read(), "order_id") == {(2,): 1}


def test_finds_id_gaps_across_positive_bigint_range(spark):
    rng = random.Random(5)
    ids = [
        2**power + offset
        for power in range(63)
        for offset in range(-3, 4)
        if rng.random() < 0.6
    ]
    ids += [*range(1000, 1200), 2**63 - 1, 2**63 - 3]
    adjacent_ids = pairwise(sorted({order_id for order_id in ids if order_id > 0}))
    orders_df = make_df(
        spark, "order_id bigint", [(order_id,) for order_id in [*ids, *ids[:9], None]]
    )
    assert collect_multiset(find_missing_id_ranges(orders_df)) == Counter(
        (low + 1, high - 1, high - low - 1)
        for low, high in adjacent_ids
        if high > low + 1
    )


def test_best_seller_orders_are_validated_without_shuffle(spark):
    products_df = spark.range(5000).selectExpr("concat('P', id) AS product_id")
    skewed_product_expr = "concat('P', if(id % 20 = 0, id, id % 20)) AS product_id"
    orders_df = spark.range(20_000).selectExpr(
        "'C1' AS customer_id", "1 AS quantity", skewed_product_expr
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        tagged_df = tag_orders(orders_df, products_df, best_sellers=True)
        assert count_shuffled_rows(tagged_df) <= 5000 + 1000
        assert collect_multiset(tagged_df, "reject_reason") == {
            (None,): 19_250,
            ("unknown_product",): 750,
        }


def test_rejects_are_scanned_once_when_large_quarantine_has_few_rows_in_range(
    spark, folder
):
    quarantine = Table(spark, f"{folder}/quarantine")
    initial_snapshot = quarantine.append(
        spark.range(20_001).selectExpr("id AS order_id", "string(NULL) AS customer_id")
    )
    incoming_df = make_df(
        spark,
        "order_id bigint, buyer string",
        [(20_000, None), (20_000, ""), *[(20_001, None)] * 2],
    )
    rejected_df = (
        Table(spark, f"{folder}/arrivals")
        .store(incoming_df)
        .withColumnRenamed("buyer", "customer_id")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert (
            count_column_scans(
                spark,
                lambda: quarantine_new_rejects(
                    quarantine, rejected_df, is_above_mark(19_999)
                ),
                "buyer",
            )
            == 1
        )
    assert collect_multiset(
        quarantine.read(quarantine.snapshot().minus(initial_snapshot))
    ) == {(20_000, ""): 1, (20_001, None): 2}
