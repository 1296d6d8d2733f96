"""Tests for versioned tables, the high-water mark and staging storage."""

import os
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.builders import Order, make_order_feed, make_df
from tests.support import collect_multiset, collect_dict, get_physical_plan
from tillhouse.concurrency import run_concurrently
from tillhouse.storage.mark import HighWaterMark, filter_above_mark
from tillhouse.storage.staging import get_checkpoint_folder, stage, staging_scope
from tillhouse.storage.table import Table

ROW_SCHEMA = "id int, part string"


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, folder):
    assert (
        Table(spark, folder, schema=make_df(spark, ROW_SCHEMA, []).schema)
        .read()
        .collect()
        == []
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, folder).read()


def test_failed_and_uncommitted_writes_are_not_visible(spark, folder):
    table = Table(spark, folder)
    table.overwrite(spark.range(1))
    table.prepare(spark.range(5))
    with pytest.raises(PySparkException):
        table.overwrite(spark.range(100).selectExpr("10 div (99 - id) AS id"))
    assert (table.snapshot().version, collect_multiset(table.read())) == (1, {(0,): 1})


def test_replaces_only_target_partitions_including_null_and_escaped_values(
    spark, folder
):
    table = Table(spark, folder, partition_by=["part"])
    table.overwrite(
        make_df(
            spark,
            ROW_SCHEMA,
            [(1, "kept"), (2, "a/b=c %20"), (3, None), (4, "emptied")],
        )
    )
    table.replace_partitions(
        make_df(spark, ROW_SCHEMA, [(5, "a/b=c %20"), (6, None)]), [["emptied"]]
    )
    assert collect_dict(table.read(), "part", "id") == {
        "kept": 1,
        "a/b=c %20": 5,
        None: 6,
    }
    assert collect_multiset(table.read_partition("a/b=c %20"), "id") == {(5,): 1}


def test_schema_evolution_allows_new_columns_but_requires_original_columns(
    spark, folder
):
    table = Table(spark, folder)
    table.append(make_df(spark, "id bigint", [(1,)]))
    table.append(make_df(spark, "note string, id int", [("new", 2)]))
    table.append(make_df(spark, "id bigint", [(3,)]))
    assert collect_dict(table.read(), "id", "note") == {1: None, 2: "new", 3: None}
    with pytest.raises(ValueError, match="lack the columns id"):
        table.append(make_df(spark, "note string", [("alone",)]))


def test_replace_folders_preserves_later_appends_and_detects_write_conflicts(
    spark, folder
):
    table = Table(spark, folder)
    snapshot = table.append(spark.range(1, 2))
    table.append(spark.range(2, 3))
    table.replace_folders(snapshot, spark.range(3, 4))
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace_folders(snapshot, spark.range(4, 5))
    assert collect_multiset(table.read()) == {(2,): 1, (3,): 1}


def test_high_water_mark_defaults_to_zero_until_saved(spark, folder):
    assert HighWaterMark(spark, folder).read() == 0
    for order_id in (2**40, 7):
        HighWaterMark(spark, folder).save(order_id)
        assert HighWaterMark(spark, folder).read() == order_id


def test_high_water_mark_filter_is_exclusive_and_pushed_down(spark):
    orders_df = stage(make_order_feed(spark, *map(Order, [None, -1, 19, 20, 21, 22])))
    assert collect_multiset(filter_above_mark(orders_df, 20), "order_id") == {
        (21,): 1,
        (22,): 1,
    }
    assert collect_multiset(
        filter_above_mark(orders_df, 21, or_unnumbered=True), "order_id"
    ) == {(None,): 1, (-1,): 1, (22,): 1}
    assert "GreaterThan(order_id,20)" in get_physical_plan(
        filter_above_mark(orders_df, 20)
    )


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage(spark.range(1))
    with staging_scope(spark):
        (inner_df,) = run_concurrently(spark, partial(stage, spark.range(1)))
        inner_file = Path(urlparse(inner_df.inputFiles()[0]).path)
        assert inner_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert inner_file.exists()
    assert not inner_file.exists()
    assert outer_df.count() == 1


def test_checkpoint_dir_is_required_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
