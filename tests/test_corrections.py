"""Tests for merge-on-read tables and the totals maintained incrementally from them."""

import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.builders import make_df
from tests.support import (
    collect_multiset,
    collect_dict,
    get_physical_plan,
    track_write_counts,
)
from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance.corrections import MergeOnReadTable
from tillhouse.maintenance.totals import refresh_totals, signed_revenue_columns
from tillhouse.storage.table import Table

SALE_SCHEMA = "order_id bigint, revenue double, month int"


@pytest.fixture
def table(spark, folder) -> MergeOnReadTable:
    """Create a table with order 1 in January, orders 2 and 3 in February, and order 4 in the null partition."""
    table = MergeOnReadTable(spark, folder, ["order_id"], partition_by=["month"])
    table.upsert(
        make_df(
            spark, SALE_SCHEMA, [(1, 1.0, 1), (2, 2.0, 2), (3, 3.0, 2), (4, 4.0, None)]
        )
    )
    return table


def by_month(sales):
    return sales.select(
        "month",
        *signed_revenue_columns(col("revenue"), "revenue"),
        col("sign").alias("orders"),
    )


def test_random_upserts_and_compactions_match_dict_model_and_keep_totals_in_sync(
    each_session, folder
):
    rng, expected = random.Random(1), {}
    table = MergeOnReadTable(
        each_session, f"{folder}/sales", ["order_id"], partition_by=["month"]
    )
    totals = Table(each_session, f"{folder}/totals")
    for compaction_threshold in (None, None, 9, None, 0, None):
        keys = rng.sample([None, *range(-3, 20)], 9)
        updates = {
            key: (rng.choice([None, 1.5, 4.0]), rng.choice([1, 2, 3, None]))
            for key in keys
        }
        table.upsert(
            make_df(
                each_session,
                SALE_SCHEMA,
                [(key, *values) for key, values in updates.items()],
            )
        )
        expected |= updates
        if compaction_threshold is not None:
            table.tidy(compaction_threshold)
        refresh_totals(totals, table, by_month, "revenue")
        assert collect_dict(table.read(), "order_id", "revenue", "month") == expected
        assert table.snapshot().properties["row_count"] == len(expected)
        expected_totals = (
            table.read()
            .groupBy("month")
            .agg(F.sum("revenue"), count("revenue"), count("*"))
        )
        assert collect_multiset(totals.read()) == collect_multiset(expected_totals)


def test_upsert_write_volume_is_proportional_to_batch_size(spark, folder, monkeypatch):
    table = MergeOnReadTable(spark, folder, ["order_id"], partition_by=["month"])
    initial_snapshot = table.upsert(
        spark.range(50_000).selectExpr(
            "id AS order_id", "1D AS revenue", "int(id % 3) AS month"
        )
    )
    write_counts = track_write_counts(monkeypatch)
    table.upsert(
        make_df(
            spark, SALE_SCHEMA, [(order_id, 2.0, 1) for order_id in (1, 2, 3, 60_000)]
        )
    )
    assert (
        sum(write_counts) == 2 * 4
        and not initial_snapshot.minus(table.snapshot()).folders
    )
    assert table.tidy().properties["pending"] == 3
    assert "Join" not in get_physical_plan(table.read(table.tidy(fold_share=0)))


def test_moved_order_appears_only_in_its_new_partition(spark, table):
    table.upsert(make_df(spark, SALE_SCHEMA, [(2, 2.5, 1)]))
    table.upsert(make_df(spark, SALE_SCHEMA, [(2, 2.7, None)]))
    ids_by_partition = [
        set(collect_dict(table.read_partition(month), "order_id", "revenue"))
        for month in (1, 2, None)
    ]
    assert ids_by_partition == [{1}, {3}, {2, 4}]
    assert not any("month=2" in path for path in table.read_partition(1).inputFiles())


def test_upsert_keeps_existing_row_with_higher_priority(spark, table):
    priority_table = MergeOnReadTable(
        spark,
        table.table.folder,
        ["order_id"],
        partition_by=["month"],
        priority="revenue",
    )
    priority_table.upsert(make_df(spark, SALE_SCHEMA, [(2, 0.5, 2), (3, 30.0, 2)]))
    priority_table.upsert(make_df(spark, SALE_SCHEMA, [(3, 20.0, 2)]))
    assert collect_dict(priority_table.read_partition(2), "order_id", "revenue") == {
        2: 2.0,
        3: 30.0,
    }


def test_concurrent_upserts_do_not_lose_or_duplicate_rows(spark, table):
    batches = [[(2, 20.0, 2), (7, 7.0, 2)], [(3, 30.0, 2), (7, 7.0, 2)], [(7, 7.0, 2)]]
    run_concurrently(
        spark,
        *(partial(table.upsert, make_df(spark, SALE_SCHEMA, rows)) for rows in batches),
    )
    assert collect_dict(table.read_partition(2), "order_id", "revenue") == {
        2: 20.0,
        3: 30.0,
        7: 7.0,
    }


def test_totals_recover_after_nan_revenue_is_corrected(spark, table, tmp_path):
    totals = Table(spark, str(tmp_path / "totals"))
    for revenue in (float("nan"), 5.0):
        table.upsert(make_df(spark, SALE_SCHEMA, [(2, revenue, 2)]))
        refresh_totals(totals, table, by_month, "revenue")
    assert collect_dict(totals.read(), "month", "revenue") == {
        1: 1.0,
        2: 8.0,
        None: 4.0,
    }


def test_upsert_skips_unchanged_rows(each_session, folder):
    table = MergeOnReadTable(
        each_session, folder, ["order_id"], partition_by=["month"], priority="month"
    )
    sales = [(1, None, 1), (2, 2.0, None), (None, 3.0, 2), (4, 4.0, 2)]
    initial_snapshot = table.upsert(make_df(each_session, SALE_SCHEMA, sales))
    assert (
        table.upsert(make_df(each_session, SALE_SCHEMA, sales)).version
        == initial_snapshot.version
    )
    updated_sales = [*sales[:3], (4, None, 2)]
    assert (
        table.upsert(make_df(each_session, SALE_SCHEMA, updated_sales)).properties[
            "pending"
        ]
        == 1
    )
    assert collect_multiset(table.read()) == dict.fromkeys(updated_sales, 1)


def test_upsert_updates_rows_with_non_comparable_columns(spark, folder):
    table = MergeOnReadTable(spark, folder, ["id"])
    for size in (1, 2):
        table.upsert(spark.range(1).selectExpr("id", f"map('size', {size}) AS tags"))
    assert collect_dict(table.read(), "id", "tags") == {0: {"size": 2}}


def test_large_batch_with_few_late_rows_is_not_written_twice(
    shuffling, folder, monkeypatch
):
    table = MergeOnReadTable(shuffling, folder, ["order_id"], partition_by=["month"])
    table.upsert(make_df(shuffling, SALE_SCHEMA, [(1, 1.0, 1), (5, 1.0, 1)]))
    write_counts = track_write_counts(monkeypatch)
    order_ids = [None, 3, *range(5, 100)]
    properties = table.upsert(
        make_df(shuffling, SALE_SCHEMA, [(order_id, 2.0, 1) for order_id in order_ids])
    ).properties
    assert write_counts == [97, 3]
    assert (
        properties["row_count"],
        properties["pending"],
        properties["highest_key"],
    ) == (98, 1, 99)
    assert collect_dict(table.read(), "order_id", "revenue") == {
        1: 1.0,
        **dict.fromkeys(order_ids, 2.0),
    }
