"""Tests for exports and publishing to a catalog."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.awkward_data import EDGE_CASE_STRINGS, write_tables
from tests.builders import HOSE, SAW, Fact, batch, make_df
from tests.support import Outage, collect_multiset, day, fail_first_calls, collect_dict
from tillhouse import schemas
from tillhouse.modelling.queries import star_flatten
from tillhouse.modelling.star import Star
from tillhouse.publishing import catalog
from tillhouse.publishing.export import MANIFEST_FILE, export_tables, read_export
from tillhouse.publishing.plain import PlainParquetTable
from tillhouse.publishing.queries import cloud_warehouse_publish
from tillhouse.storage.files import FileSystem

SALE_SCHEMA = "order_id bigint, year int, month int"


def test_export_round_trip_is_lossless(spark, folder):
    doubles = [
        None,
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        float("nan"),
        float("-inf"),
    ]
    rows = [
        (text, value, text)
        for text in [*EDGE_CASE_STRINGS, '"', '""', " padded ", "#x", "\\"]
        for value in doubles
    ]
    export_tables(
        spark,
        {"odd": make_df(spark, "first string, value double, last string", rows)},
        folder,
    )
    actual_rows = read_export(spark, folder)["odd"].collect()
    assert sorted(repr(tuple(row)) for row in actual_rows) == sorted(map(repr, rows))

    (manifest_entry,) = json.loads(Path(folder, MANIFEST_FILE).read_text())
    assert manifest_entry["row_count"] == len(rows)
    assert [Path(folder, file) for file in manifest_entry["files"]] == sorted(
        Path(folder).glob("odd/*.csv")
    )


def test_failed_upload_is_not_visible_and_duplicate_upload_is_skipped(
    spark, tmp_path, monkeypatch
):
    spark.sql("CREATE NAMESPACE target LOCATION :folder", {"folder": str(tmp_path)})
    remote = catalog.RemoteWarehouse(spark, "target")
    star = Star(
        batch(spark, Fact(1), Fact(2)),
        make_df(spark, schemas.DIM_PRODUCT, [(1, *HOSE)]),
        make_df(spark, schemas.DIM_CUSTOMER, []),
        make_df(spark, schemas.DIM_DATE, []),
    )
    assert remote.publish_star("opening", star)

    products_df = make_df(spark, schemas.DIM_PRODUCT, [(1, *SAW)])
    corrected_star = replace(
        star, facts=batch(spark, Fact(2, revenue=7.0)), products=products_df
    )
    monkeypatch.setattr(catalog, "literal_rows", fail_first_calls(catalog.literal_rows))
    with pytest.raises(Outage):
        remote.publish_star("correction", corrected_star)
    assert collect_dict(remote.star().facts, "order_id", "revenue") == {
        1: 10.0,
        2: 10.0,
    }

    assert remote.publish_star("correction", corrected_star)
    assert not remote.publish_star("opening", star)
    assert collect_dict(remote.star().facts, "order_id", "revenue") == {1: 10.0, 2: 7.0}
    assert collect_multiset(remote.star().products) == {(1, *SAW): 1}


def test_republish_adds_dimension_rows_and_late_batch_does_not_overwrite_newer_facts(
    spark, tmp_path_factory
):
    spark.sql(
        "CREATE NAMESPACE twice LOCATION :folder",
        {"folder": str(tmp_path_factory.mktemp("target"))},
    )
    newer_fact = Fact(1, revenue=2.0, load_date=day("2026-01-02"))
    late_facts = [Fact(1, feed_seq=2), Fact(2, 2, feed_seq=3)]
    for products, batches in (
        ([(1, *HOSE)], [newer_fact]),
        ([(1, *HOSE), (2, *SAW)], [newer_fact, *late_facts]),
    ):
        source_dir = write_tables(
            tmp_path_factory.mktemp("source"),
            {"stored_products": products, "fact_batches": batches},
        )
        cloud_warehouse_publish(spark, source_dir, "twice")
    published_df = spark.table("twice.fact_sales").join(
        spark.table("twice.dim_product"), "product_key"
    )
    assert collect_multiset(published_df, "order_id", "revenue", "product_id") == {
        (1, 2.0, "P1"): 1,
        (2, 10.0, "P2"): 1,
    }
    assert (
        collect_multiset(spark.table("twice.uploads"), "table_name")["dim_date",] == 1
    )


def test_plain_parquet_output_has_no_duplicates_after_rerun(spark, awkward_dir, folder):
    for _ in range(2):
        star_flatten(spark, awkward_dir, folder)
    source_df = spark.read.parquet(f"{awkward_dir}/stored_facts.parquet")
    assert collect_multiset(spark.read.parquet(folder), "order_id") == collect_multiset(
        source_df, "order_id"
    )


@pytest.mark.parametrize("renames_done", [0, 1])
def test_interrupted_publish_exposes_no_partial_data_and_can_be_retried(
    spark, folder, monkeypatch, renames_done
):
    table = PlainParquetTable(spark, folder)
    new_df = make_df(spark, SALE_SCHEMA, [(1, 2026, 2)])
    table.publish(make_df(spark, SALE_SCHEMA, [(1, 2026, 1)]))
    rename_funcs = iter(
        [*[FileSystem.rename] * renames_done, fail_first_calls(FileSystem.rename)]
    )
    with monkeypatch.context() as patch, pytest.raises(Outage):
        patch.setattr(FileSystem, "rename", lambda *args: next(rename_funcs)(*args))
        table.publish(new_df)
    previous_path = folder if renames_done == 0 else table.retired_paths()[-1]
    assert collect_multiset(spark.read.parquet(previous_path)) == {(1, 2026, 1): 1}
    assert (
        collect_multiset(table.publish(new_df))
        == collect_multiset(spark.read.parquet(folder))
        == collect_multiset(new_df)
    )
    table.publish(new_df.limit(0))
    assert (spark.read.parquet(folder).dtypes, spark.read.parquet(folder).count()) == (
        new_df.dtypes,
        0,
    )


def test_publish_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        PlainParquetTable(spark, str(tmp_path)).publish(make_df(spark, SALE_SCHEMA, []))
