"""Tests for upserts, partition pruning, backfills and compaction on a table partitioned by month."""

from functools import partial
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.builders import HOSE, make_product_catalogue, make_df
from tests.support import collect_multiset, collect_dict, get_physical_plan
from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.maintenance.compaction import compact
from tillhouse.maintenance.partitions import (
    build_partition_inventory,
    read_months,
    reprice_month,
)
from tillhouse.operators.pruning import build_range_filter
from tillhouse.operators.upsert import upsert
from tillhouse.storage.staging import stage
from tillhouse.storage.table import Table, monthly_table

SALE_SCHEMA = "order_id bigint, revenue double, year int, month int"


@pytest.fixture
def table(spark, folder) -> Table:
    """Return a table with order 1 in January, 2 and 3 in February, 4 in March and 5 in the null partition."""
    sales = [
        (1, 1.0, 2026, 1),
        (2, 2.0, 2026, 2),
        (3, 3.0, 2026, 2),
        (4, 4.0, 2026, 3),
        (5, 5.0, None, None),
    ]
    table = monthly_table(spark, folder)
    upsert(table, make_df(spark, SALE_SCHEMA, sales))
    return table


def test_upsert_updates_moves_and_inserts_rows_idempotently(spark, table):
    march_files = table.read_partition(2026, 3).inputFiles()
    changes_df = make_df(
        spark,
        SALE_SCHEMA,
        [
            (1, 1.5, 2026, 2),
            (2, None, 2026, 2),
            (5, 5.5, None, None),
            (6, 6.0, 2026, 4),
        ],
    )
    for _ in range(2):
        upsert(table, changes_df)
        actual = collect_dict(table.read(), "order_id", "revenue", "month")
        assert actual == {
            1: (1.5, 2),
            2: (None, 2),
            3: (3.0, 2),
            4: (4.0, 3),
            5: (5.5, None),
            6: (6.0, 4),
        }
    assert ("2026", "1") not in table.snapshot().partitions
    assert table.read_partition(2026, 3).inputFiles() == march_files


def test_insert_only_upsert_does_not_rewrite_existing_files(spark, table):
    before = table.snapshot()
    assert not before.minus(
        upsert(table, make_df(spark, SALE_SCHEMA, [(9, 9.0, 2026, 2)]))
    ).folders


def test_concurrent_upserts_do_not_lose_or_duplicate_rows(spark, table):
    changes = [
        [(2, 20.0, 2026, 2), (7, 7.0, 2026, 2)],
        [(3, 30.0, 2026, 2), (7, 7.0, 2026, 2)],
    ]
    run_concurrently(
        spark,
        *(
            partial(upsert, table, make_df(spark, SALE_SCHEMA, rows))
            for rows in changes
        ),
    )
    assert collect_dict(table.read_partition(2026, 2), "order_id", "revenue") == {
        2: 20.0,
        3: 30.0,
        7: 7.0,
    }


def test_reads_prune_partitions_to_requested_months(table):
    in_range_df = read_months(table, "2025-12-31", "2026-02-01")
    assert sorted(path.split("/")[-2] for path in in_range_df.inputFiles()) == [
        "month=1",
        "month=2",
    ]
    partition_filters = (
        get_physical_plan(table.read().filter("month = 2"))
        .split("PartitionFilters: ")[1]
        .split("]")[0]
    )
    assert "month" in partition_filters


def test_compaction_splits_large_partition_into_non_overlapping_files(spark, folder):
    table = Table(
        spark, folder, partition_by=["year"], sort_by=["order_id"], gather=False
    )
    permuted_id_expr = "id * 7919 % 60000 AS order_id"
    table.append(
        spark.range(0, 60_000, 1, 12).selectExpr(
            permuted_id_expr, "rand(1) AS revenue", "2026 AS year"
        )
    )
    (before,) = build_partition_inventory(table).collect()
    compact(table, target_bytes=before.total_bytes // 3 + 1)
    (after,) = build_partition_inventory(table).collect()
    assert (before.file_count, after.file_count, after.row_count) == (12, 3, 60_000)
    file_ranges = (
        table.read()
        .groupBy(input_file_name())
        .agg(F.min("order_id"), F.max("order_id"))
        .collect()
    )
    assert all(
        high < low
        for (_, high), (low, _) in pairwise(sorted(row[1:] for row in file_ranges))
    )


@pytest.mark.parametrize(
    "strays",
    [[], [7], [None, -(2**63), 7, 500_000, 2**63 - 1], range(0, 900_000, 30_000)],
)
def test_range_filter_stays_selective_with_outlier_ids(spark, strays):
    batch_df = make_df(
        spark,
        "id bigint",
        [(row_id,) for row_id in [*range(999_000, 1_000_000), *strays]],
    )
    range_filter = build_range_filter(batch_df, "id")
    assert batch_df.filter(range_filter).count() == batch_df.count()
    assert spark.range(1_000_000).filter(range_filter).count() < 1_100
    assert "PushedFilters: [Or(" in get_physical_plan(
        stage(spark.range(9)).filter(range_filter)
    )


def test_backfill_restates_one_month_idempotently(spark, folder):
    table = monthly_table(spark, folder)
    sales = [(1, 1.0, 2026, 1, 1, 3), (2, 1.0, 2026, 1, 99, 3), (3, 1.0, 2026, 2, 1, 3)]
    table.overwrite(
        make_df(spark, f"{SALE_SCHEMA}, product_key bigint, quantity int", sales)
    )
    february_files = table.read_partition(2026, 2).inputFiles()
    for _ in range(2):
        reprice_month(
            table,
            2026,
            1,
            make_df(spark, schemas.DIM_PRODUCT, [(1, *HOSE)]),
            make_product_catalogue(spark),
        )
    actual = collect_dict(table.read(), "order_id", "revenue", "restated")
    assert actual == {1: (30.0, True), 2: (1.0, None), 3: (1.0, None)}
    assert table.read_partition(2026, 2).inputFiles() == february_files


def test_compaction_uses_one_task_per_month_without_shuffle(spark, folder, monkeypatch):
    table = monthly_table(spark, folder)
    sales = [(order_id, 1.0, 2026, order_id % 12 + 1) for order_id in range(24)]
    for batch_rows in (sales[:12], sales[12:]):
        table.append(make_df(spark, SALE_SCHEMA, batch_rows))
    written_dfs = []
    original_write = table.write_files
    monkeypatch.setattr(
        table, "write_files", lambda df: written_dfs.append(df) or original_write(df)
    )
    compact(table)
    (compacted_df,) = written_dfs
    assert (
        list(
            collect_multiset(
                compacted_df.select(spark_partition_id().alias("task"))
            ).values()
        )
        == [2] * 12
    )
    assert "Exchange" not in get_physical_plan(compacted_df)
    assert (collect_multiset(table.read()), len(table.read().inputFiles())) == (
        dict.fromkeys(sales, 1),
        12,
    )
