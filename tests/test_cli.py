"""Tests for the command-line interface, using synthetic CSV files."""

from pathlib import Path

import pytest

from tests.builders import ORDER_HEADER, PRODUCT_HEADER
from tests.support import collect_multiset, day, query_duckdb, collect_dict
from tillhouse.cli import main
from tillhouse.jobs import discover_jobs
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.table import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.cli.build_session", lambda: spark)


@pytest.fixture
def inputs(tmp_path) -> Path:
    (tmp_path / "products.csv").write_text(
        f'{PRODUCT_HEADER}\nP1,"Hose, 20 m",Garden,10\nP2,Saw,Tools,25.5\nP3;'
    )
    valid_lines = ["1,C1,Leeds,P1,2,2026-01-05", "2,C1,York,P2,2,2026-02-05"]
    invalid_lines = [
        "3,C1,York,P9,1,2026-02-05",
        "x,C1,York,P1,1,2026-02-05",
        "4,C1,Yo",
    ]
    (tmp_path / "orders.csv").write_text(
        "\n".join([ORDER_HEADER, *valid_lines, *invalid_lines])
    )
    return tmp_path


def test_load_reports_revenue_and_is_idempotent(spark, inputs, folder, capsys):
    warehouse = Warehouse(spark, folder)
    for _ in range(2):
        main(["load", str(inputs), folder])
        assert "|Tools|51.0|\n|Garden|20.0|" in capsys.readouterr().out.replace(" ", "")
        assert collect_dict(
            warehouse.quarantine.read(), "reject_reason", "line_text"
        ) == {
            "unknown_product": None,
            "malformed_order_id": "x,C1,York,P1,1,2026-02-05",
            "malformed_line": "4,C1,Yo",
        }
    assert (warehouse.mark.read(), warehouse.facts.snapshot().version) == (2, 1)
    assert collect_multiset(
        warehouse.faulty_listings.read(), "line_text", "parse_error"
    ) == {("P3;", "malformed_line"): 1}


def test_load_reads_columns_by_name_and_reports_header_mismatches(
    spark, inputs, folder, caplog
):
    reordered_header = ORDER_HEADER.replace(
        "customer_id,customer_city", "customer_city,customer_id"
    )
    (inputs / "orders.csv").write_text(
        f"{reordered_header}\n1,Leeds,C1,P1,2,2026-01-05"
    )
    (inputs / "orders-2.csv").write_text(
        "id,who,where,what,units,day\n2,C2,York,P1,2,2026-01-05"
    )
    main(["load", str(inputs), folder])
    warehouse = Warehouse(spark, folder)
    assert collect_multiset(
        warehouse.star().resolve("order_id", "customer_id", "city")
    ) == {(1, "C1", "Leeds"): 1}
    assert collect_multiset(warehouse.odd_headers.read(), "header_status") == {
        ("reordered",): 1,
        ("unusable",): 1,
    }
    assert collect_multiset(warehouse.quarantine.read(), "reject_reason") == {
        ("unusable_header",): 1
    }
    assert "1 files have a reordered header and 1 an unusable one" in caplog.text


def test_rebuild_overwrites_fact_table(spark, inputs, folder):
    main(["rebuild", str(inputs), folder])
    (inputs / "orders.csv").write_text(f"{ORDER_HEADER}\n5,C1,York,P1,1,2026-03-05")
    main(["rebuild", str(inputs), folder])
    assert collect_multiset(
        Warehouse(spark, folder).facts.read(), "order_id", "customer_key", "month"
    ) == {(5, 2, 3): 1}
    assert collect_dict(
        Warehouse(spark, folder).revenue_report.read(), "category", "total_revenue"
    ) == {"Garden": 10.0}


def test_load_after_rebuild_deduplicates_orders_in_facts_report_and_run_log(
    spark, inputs, folder
):
    (inputs / "orders.csv").write_text(
        f"{ORDER_HEADER}\n1,C1,York,P1,1,2026-03-05\n1,C1,York,P1,3,2026-03-05"
    )
    for command in ("rebuild", "load"):
        main([command, str(inputs), folder])
    warehouse = Warehouse(spark, folder)
    assert (
        collect_multiset(warehouse.facts.read(), "revenue")
        == collect_multiset(warehouse.revenue_report.read(), "total_revenue")
        == {(30,): 1}
    )
    assert collect_multiset(warehouse.runs.read(), "fact_rows") == {(1,): 1}


def test_daily_runs_on_csv_files_build_customer_history(spark, inputs, folder):
    main(
        [
            "daily",
            str(inputs),
            folder,
            "--csv",
            "--date",
            "2026-02-06",
            "--retries",
            "0",
        ]
    )
    (inputs / "orders-2.csv").write_text(f"{ORDER_HEADER}\n5,C1,Bath,P1,1,2026-03-05")
    main(
        [
            "daily",
            str(inputs),
            folder,
            "--csv",
            "--date",
            "2026-03-06",
            "--retries",
            "0",
        ]
    )
    warehouse = Warehouse(spark, folder)
    # The first file's invalid lines are still in the input directory but don't count toward the second run's rejection rate.
    assert collect_dict(warehouse.metrics.read(), "mark_before", "rejection_rate") == {
        0: 0.6,
        2: 0.0,
    }
    joined_df = warehouse.star().resolve("order_id", "city", "expiry_date")
    expired_version = ("York", day("2026-03-06"))
    assert collect_dict(joined_df, *joined_df.columns) == {
        1: expired_version,
        2: expired_version,
        5: ("Bath", None),
    }


def test_lists_all_jobs_and_saves_job_output(spark, awkward_dir, folder, capsys):
    main(["jobs"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_jobs())
    main(["run", "revenue_by_category", awkward_dir, "--save", folder])
    assert spark.read.parquet(folder).columns == ["category", "total_revenue"]


def test_job_accepts_options_and_overwrites_previous_output(spark, awkward_dir, folder):
    for threshold, expected_alert in (("-1", True), ("1", False)):
        main(
            [
                "run",
                "dq_metrics_gate",
                awkward_dir,
                f"threshold={threshold}",
                f"output_dir={folder}",
            ]
        )
        assert set(
            collect_dict(Table(spark, folder).read(), "load_date", "alert").values()
        ) == {expected_alert}
    with pytest.raises(SystemExit, match="takes: threshold, output_dir"):
        main(["run", "dq_metrics_gate", awkward_dir, "limit=1"])


def test_adopt_imports_star_schema_once_and_daily_loads_incrementally(
    spark, awkward_dir, folder
):
    main(["adopt", awkward_dir, folder])
    assert Warehouse(spark, folder).mark.read() == 409
    with pytest.raises(FileExistsError):
        main(["adopt", awkward_dir, folder])
    main(["daily", awkward_dir, folder, "--date", "2026-07-01", "--retries", "0"])
    (max_loadable_order_id,) = query_duckdb(
        awkward_dir, "SELECT max(order_id) FROM loadable"
    )[0]
    assert Warehouse(spark, folder).mark.read() == max_loadable_order_id
