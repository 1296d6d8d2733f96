"""Tests for streaming jobs with out-of-order data, failures and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HOSE,
    ORDER_HEADER,
    SAW,
    Fact,
    Order,
    batch,
    make_product_catalogue,
    make_order_feed,
    make_df,
)
from tests.support import (
    collect_multiset,
    day,
    fail_first_calls,
    collect_dict,
    track_write_counts,
)
from tillhouse import schemas
from tillhouse.history.versions import CUSTOMER_CITY_SCD2
from tillhouse.maintenance.journal import FactJournal
from tillhouse.plans.warehouse import Warehouse
from tillhouse.storage.table import Table
from tillhouse.streaming import orders
from tillhouse.streaming.dimensions import StreamingHistoryTable
from tillhouse.streaming.facts import keep_category_report
from tillhouse.streaming.increments import StreamJob, read_parquet_stream
from tillhouse.streaming.landing import CsvIngestion


@pytest.fixture
def landing(tmp_path) -> str:
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing")


def write_to_landing(df, landing_dir: str) -> None:
    df.coalesce(1).write.parquet(landing_dir, mode="append")


def fail_and_resume(job: StreamJob) -> None:
    with pytest.raises(StreamingQueryException, match="Outage"):
        job.catch_up()
    job.catch_up()


def test_keeps_latest_record_regardless_of_micro_batch_order(
    spark, landing, folder, monkeypatch
):
    warehouse = Warehouse(spark, folder)
    job = orders.load_orders(
        read_parquet_stream(spark, landing, schemas.ORDER_FEED),
        make_product_catalogue(spark),
        warehouse,
    )
    monkeypatch.setattr(
        warehouse, "upsert_facts", fail_first_calls(warehouse.upsert_facts)
    )
    write_to_landing(
        make_order_feed(spark, Order(5, quantity=2, feed_seq=9), Order(6, quantity=0)),
        landing,
    )
    fail_and_resume(job)
    write_to_landing(
        make_order_feed(spark, Order(5, feed_seq=3), Order(1, feed_seq=4)), landing
    )
    job.catch_up()
    assert collect_dict(warehouse.facts.read(), "order_id", "quantity") == {1: 1, 5: 2}
    assert (
        warehouse.quarantine.read().count(),
        warehouse.customers.read().count(),
    ) == (1, 1)
    assert collect_multiset(
        warehouse.revenue_report.read(), "category", "total_revenue"
    ) == {("Garden", 30.0): 1}


def test_micro_batch_does_not_rewrite_existing_facts(
    spark, landing, folder, monkeypatch
):
    warehouse = Warehouse(spark, folder)
    job = orders.load_orders(
        read_parquet_stream(spark, landing, schemas.ORDER_FEED),
        make_product_catalogue(spark),
        warehouse,
    )
    write_to_landing(make_order_feed(spark, *map(Order, range(1, 5001))), landing)
    job.catch_up()
    write_counts = track_write_counts(monkeypatch, "fact_sales")
    write_to_landing(
        make_order_feed(spark, Order(7, quantity=3, feed_seq=6000), Order(6000)),
        landing,
    )
    job.catch_up()
    assert sum(write_counts) == 2 * 2
    assert collect_multiset(
        warehouse.revenue_report.read(), "orders", "total_revenue"
    ) == {(5001, 50_030.0): 1}


def test_stream_compacts_output_table_periodically(spark, landing, folder, monkeypatch):
    monkeypatch.setattr("tillhouse.streaming.increments.INCREMENTS_PER_TIDYING", 3)
    for order_id in range(3):
        write_to_landing(make_order_feed(spark, Order(order_id)), landing)
    output_table = Table(spark, folder)
    orders.drop_resends(
        read_parquet_stream(spark, landing, schemas.ORDER_FEED, files_per_increment=1),
        output_table,
    ).catch_up()
    assert (output_table.read().count(), len(output_table.read().inputFiles())) == (
        3,
        1,
    )


def test_running_query_drops_duplicates_and_keeps_corrections(spark, landing, folder):
    output_table = Table(spark, folder)
    query = orders.drop_resends(
        read_parquet_stream(spark, landing, schemas.ORDER_FEED), output_table
    ).keep_running("1 second")
    try:
        for batch_orders in (
            [Order(1, None), Order(None)],
            [Order(1, None, quantity=2), Order(1, None)],
        ):
            write_to_landing(make_order_feed(spark, *batch_orders), landing)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(output_table.read(), "order_id", "quantity") == {
        (1, 1): 1,
        (1, 2): 1,
    }


def test_late_arriving_earlier_record_reassigns_revenue_date(spark, landing, folder):
    totals_table = Table(spark, folder)
    job = orders.book_daily_revenue(
        read_parquet_stream(spark, landing, schemas.ORDER_FEED),
        make_product_catalogue(spark),
        totals_table,
    )
    write_to_landing(
        make_order_feed(spark, Order(1, order_date=day("2030-01-01"), feed_seq=9)),
        landing,
    )
    job.catch_up()
    write_to_landing(
        make_order_feed(spark, Order(1), Order(2, received_at=datetime(2026, 1, 13))),
        landing,
    )
    job.catch_up()
    assert collect_multiset(totals_table.read().drop("priced_orders")) == {
        (day("2026-01-05"), 1, 10.0, 1): 1
    }


def test_out_of_order_load_is_merged_into_scd2_history(spark, folder):
    january, february, march = (day(f"2026-0{month}-01") for month in (1, 2, 3))
    schema = "customer_id string, city string, load_date date, feed_seq bigint"
    history = StreamingHistoryTable(spark, folder, CUSTOMER_CITY_SCD2)
    history.merge(
        make_df(spark, schema, [(None, "Leeds", january, 1), (None, "Leeds", march, 3)])
    )
    for _ in range(2):
        history.merge(make_df(spark, schema, [(None, "York", february, 2)]))
    assert collect_dict(
        history.versions(), "effective_date", "city", "expiry_date", "is_current"
    ) == {
        january: ("Leeds", february, False),
        february: ("York", march, False),
        march: ("Leeds", None, True),
    }


def test_correction_is_counted_once_after_failure_between_report_and_fact_writes(
    spark, landing, folder, monkeypatch
):
    journal = FactJournal(spark, f"{folder}/facts")
    report = Table(spark, f"{folder}/report")
    journal.start_from(batch(spark, Fact(1)))
    products_df = make_df(spark, schemas.DIM_PRODUCT, [(1, *HOSE), (2, *SAW)])
    monkeypatch.setattr(journal, "upsert", fail_first_calls(journal.upsert))
    write_to_landing(batch(spark, Fact(1, product_key=2, revenue=25.0)), landing)
    fail_and_resume(
        keep_category_report(
            read_parquet_stream(spark, landing, schemas.FACT_FEED),
            journal,
            products_df,
            report,
        )
    )
    assert collect_multiset(report.read()) == {("Tools", 1, 1, 2500): 1}
    assert collect_dict(journal.read(), "order_id", "product_key") == {1: 2}


def test_two_streams_writing_to_one_journal_do_not_lose_orders(spark, tmp_path, folder):
    journal = FactJournal(spark, f"{folder}/facts")
    products_df = make_df(spark, schemas.DIM_PRODUCT, [(1, *HOSE)])
    journal.start_from(batch(spark, Fact(1)))
    for order_id in (2, 3):
        landing_dir = str(tmp_path / f"landing-{order_id}")
        report = Table(spark, f"{folder}/report-{order_id}")
        write_to_landing(batch(spark, Fact(order_id)), landing_dir)
        keep_category_report(
            read_parquet_stream(spark, landing_dir, schemas.FACT_FEED),
            journal,
            products_df,
            report,
        ).catch_up()
    assert (report.read().first().orders, journal.read().count()) == (3, 3)


def test_file_is_ingested_exactly_once_after_partial_micro_batch_failure(
    spark, tmp_path, landing, folder, monkeypatch
):
    # Synthetic data; the last two lines are intentionally malformed.
    lines = [
        ORDER_HEADER,
        "1,C1,Leeds,P1,2,2026-01-05",
        "2,C1,Leeds,P1,two,2026-01-05",
        "3,C1",
    ]
    (tmp_path / "landing" / "shop [1].csv").write_text("\n".join(lines))
    (tmp_path / "landing" / "idle.csv").write_text(ORDER_HEADER)
    ingestion = CsvIngestion(spark, folder, schemas.ORDER)
    monkeypatch.setattr(
        ingestion.quarantine, "append", fail_first_calls(ingestion.quarantine.append)
    )
    fail_and_resume(ingestion.watch(landing))
    assert collect_multiset(ingestion.ledger()) == {
        ("shop [1].csv", 3, 1, 1, 1): 1,
        ("idle.csv", 0, 0, 0, 0): 1,
    }
    assert collect_multiset(ingestion.staging.read(), "order_id") == {(1,): 1}
    assert collect_dict(
        ingestion.quarantine.read(), "line_text", "file_name"
    ) == dict.fromkeys(lines[2:], "shop [1].csv")
