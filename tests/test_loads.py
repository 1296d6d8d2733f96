"""End-to-end tests for the load pipelines, including failures, retries and reruns."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from tests.builders import (
    HOSE,
    KITE,
    SAW,
    Fact,
    Order,
    batch,
    make_product_catalogue,
    make_order_feed,
    make_df,
)
from tests.support import (
    Outage,
    collect_multiset,
    day,
    fail_first_calls,
    collect_dict,
    get_physical_plan,
    count_shuffled_rows,
    track_write_counts,
    settings,
)
from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import arrival_date
from tillhouse.modelling.dimensions import epoch_days_to_order_dates
from tillhouse.modelling.facts import PRICING_COLUMNS
from tillhouse.modelling.star import Star
from tillhouse.plans.daily import DailyRun
from tillhouse.plans.gated import load_with_quality_gate, release_batches
from tillhouse.plans.incremental import (
    LoadPolicy,
    RunLog,
    load_new_orders,
    retry_rejects,
)
from tillhouse.plans.queries import _build_category_run_report
from tillhouse.plans.warehouse import (
    FACT_TABLE_SCHEMA,
    RESERVED_KEY_PROPERTY,
    Warehouse,
    should_repartition_by_month,
)


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


def read_revenue_report(warehouse: Warehouse) -> dict[str, float]:
    return collect_dict(warehouse.revenue_report.read(), "category", "total_revenue")


def test_next_load_recovers_from_failure_before_watermark_is_saved(
    spark, warehouse, monkeypatch
):
    orders = [Order(1, "C2", quantity=2), Order(2, quantity=0)]
    monkeypatch.setattr(warehouse.mark, "save", fail_first_calls(warehouse.mark.save))
    with pytest.raises(Outage):
        load_new_orders(
            warehouse,
            make_order_feed(spark, *orders),
            make_product_catalogue(spark, HOSE),
        )
    assert (warehouse.mark.read(), warehouse.facts.read().count()) == (0, 1)

    orders += [Order(3, "C1", product_id="P2"), Order(4, order_date=None)]
    restarted = Warehouse(spark, warehouse.folder)
    assert load_new_orders(
        restarted, make_order_feed(spark, *orders), make_product_catalogue(spark)
    ) == RunLog(1, 0, 4, 3, 1, 1, 2, 4, False)
    assert collect_multiset(
        restarted.quarantine.read(), "order_id", "reject_reason"
    ) == {(2, "invalid_quantity"): 1}
    assert collect_dict(restarted.customers.read(), "customer_key", "customer_id") == {
        1: "C2",
        2: "C1",
    }
    assert read_revenue_report(restarted) == {"Garden": 20.0, "Tools": 25.0}

    snapshot_before_rerun = restarted.facts.snapshot()
    assert load_new_orders(
        restarted, make_order_feed(spark, *orders), make_product_catalogue(spark)
    ) == RunLog(2, 4, 0, 0, 0, 0, 2, 4, True)
    assert restarted.facts.snapshot() == snapshot_before_rerun


def test_lookback_loads_corrections_and_retry_loads_rejects(spark, warehouse):
    orders = [Order(1), Order(2, product_id="P3"), Order(9)]
    load_new_orders(
        warehouse, make_order_feed(spark, *orders), make_product_catalogue(spark)
    )
    corrected_df = make_order_feed(
        spark, *orders, Order(1, quantity=5), Order(9, quantity=5)
    )
    load_new_orders(
        warehouse, corrected_df, make_product_catalogue(spark), LoadPolicy(look_back=3)
    )
    assert collect_dict(warehouse.facts.read(), "order_id", "quantity") == {1: 1, 9: 5}
    assert warehouse.products.snapshot().version == 1

    retry_rejects(warehouse, make_product_catalogue(spark, KITE))
    assert read_revenue_report(warehouse) == {"Garden": 60.0, "Toys": 4.0}
    assert (warehouse.quarantine.read().count(), warehouse.mark.read()) == (0, 9)


def test_concurrent_loads_do_not_duplicate_surrogate_keys_or_customers(
    spark, warehouse
):
    order_dfs = [
        make_order_feed(spark, Order(1, "shared"), Order(2, customer_id))
        for customer_id in "ABC"
    ]
    run_concurrently(
        spark,
        *(partial(warehouse.extend_customers, orders_df) for orders_df in order_dfs),
    )
    customer_keys = collect_dict(
        warehouse.customers.read(), "customer_id", "customer_key"
    )
    assert (sorted(customer_keys), sorted(customer_keys.values())) == (
        ["A", "B", "C", "shared"],
        [1, 2, 3, 4],
    )


def test_report_refresh_is_incremental_until_product_category_changes(
    spark, warehouse, monkeypatch
):
    def upsert_fact(order_id: int) -> None:
        warehouse.facts.upsert(
            make_df(spark, FACT_TABLE_SCHEMA, [(*Fact(order_id), 2026, 1)])
        )

    warehouse.refresh_products(make_product_catalogue(spark))
    upsert_fact(1)
    warehouse.refresh_report()
    upsert_fact(2)

    folder_counts = []
    original_read = warehouse.facts.read
    monkeypatch.setattr(
        warehouse.facts,
        "read",
        lambda snapshot: folder_counts.append(len(snapshot.folders))
        or original_read(snapshot),
    )
    warehouse.refresh_products(
        make_product_catalogue(spark, ("P1", "Hose", "Garden", 12.0))
    )
    warehouse.refresh_report()
    assert (read_revenue_report(warehouse), folder_counts) == ({"Garden": 20.0}, [1])

    warehouse.refresh_products(
        make_product_catalogue(spark, ("P1", "Hose", "Plumbing", 12.0))
    )
    warehouse.refresh_report()
    assert (read_revenue_report(warehouse), folder_counts) == (
        {"Plumbing": 20.0},
        [1, 2],
    )


def test_held_batch_loads_only_on_release_and_does_not_overwrite_newer_rows(
    spark, warehouse
):
    bad_day = datetime(2026, 1, 5)
    good_day = datetime(2026, 1, 6)
    held_orders = [
        Order(1, received_at=bad_day),
        Order(2, received_at=bad_day),
        Order(3, quantity=0, received_at=bad_day),
    ]
    batches_df = make_order_feed(
        spark, *held_orders, Order(2, quantity=7, received_at=good_day)
    ).withColumn("load_date", arrival_date())
    assert load_with_quality_gate(
        warehouse, batches_df, make_product_catalogue(spark)
    ) == [bad_day.date()]
    assert collect_dict(warehouse.facts.read(), "order_id", "quantity") == {2: 7}
    assert collect_dict(warehouse.alerts.read(), "load_date", "reason_counts") == {
        bad_day.date(): {"invalid_quantity": 1}
    }
    assert warehouse.metrics.read().count() == 2

    release_batches(warehouse, [bad_day])
    assert collect_dict(warehouse.facts.read(), "order_id", "quantity") == {1: 1, 2: 7}
    with pytest.raises(LookupError, match="2026-01-05"):
        release_batches(warehouse, [bad_day])


def test_batch_held_across_multiple_loads_is_released_in_full(spark, warehouse):
    for valid_order_id in (1, 3, 3):
        partial_batch_df = make_order_feed(
            spark, Order(valid_order_id), Order(valid_order_id + 1, quantity=0)
        ).withColumn("load_date", arrival_date())
        load_with_quality_gate(
            warehouse, partial_batch_df, make_product_catalogue(spark)
        )
    assert warehouse.held_batches.read().count() == 4
    release_batches(warehouse, ["2026-01-05"])
    assert (
        collect_multiset(warehouse.facts.read(), "order_id"),
        read_revenue_report(warehouse),
    ) == ({(1,): 1, (3,): 1}, {"Garden": 20.0})


def test_daily_run_preserves_history_and_alerts_once_across_failures_and_rerun(
    spark, warehouse, monkeypatch
):
    customers_df = make_df(
        spark,
        schemas.CUSTOMER_HISTORY,
        [(1, "C1", "Leeds", "trade", day("2025-01-01"), None, True)],
    )
    dates_df = make_df(spark, schemas.DIM_DATE, [(1, day("2026-01-02"), 2026, 1, 2)])
    facts_df = batch(spark, Fact(1), Fact(2, customer_key=2)).select(
        *schemas.FACT.names
    )
    warehouse.adopt(
        Star(
            facts_df,
            make_df(spark, schemas.DIM_PRODUCT, [(1, *SAW)]),
            customers_df,
            dates_df,
        )
    )

    alerts = []
    monkeypatch.setattr(
        warehouse, "extend_dates", fail_first_calls(warehouse.extend_dates)
    )
    monkeypatch.setattr(warehouse.mark, "save", fail_first_calls(warehouse.mark.save))
    daily_run = DailyRun(warehouse, "2026-01-06", retry_delay=0, on_alert=alerts.append)
    for _ in range(2):
        daily_run.run(
            make_order_feed(
                spark,
                Order(2, quantity=9),
                Order(3, "C1", "York"),
                Order(4, quantity=0),
            ),
            make_product_catalogue(spark),
        )

    joined_df = warehouse.star().resolve("order_id", "city", "segment", "is_current")
    assert collect_dict(joined_df, *joined_df.columns) == {
        1: ("Leeds", "trade", False),
        2: (None, None, None),
        3: ("York", "trade", True),
    }
    assert warehouse.customers.read().count() == 2
    assert [(alert.load_date, alert.rejection_rate) for alert in alerts] == [
        (day("2026-01-06"), 0.5)
    ]
    assert (warehouse.mark.read(), len(warehouse.facts.read().inputFiles())) == (3, 1)
    assert read_revenue_report(warehouse) == {"Tools": 20.0, "Garden": 10.0}
    assert collect_dict(warehouse.runs.read(), "run_no", "new_rows", "fact_rows") == {
        1: (2, 3),
        2: (1, 3),
    }


def test_incremental_loads_and_daily_runs_can_be_interleaved(spark, warehouse):
    orders = [
        Order(1, "C1", "York"),
        Order(2, "C1", "Bath", order_date=day("2026-02-05")),
    ]
    load_new_orders(
        warehouse, make_order_feed(spark, *orders), make_product_catalogue(spark)
    )
    orders.append(Order(3, "C2"))
    assert (
        DailyRun(warehouse, "2026-03-01", retries=0)
        .run(make_order_feed(spark, *orders), make_product_catalogue(spark))
        .run_no
        == 2
    )
    assert read_revenue_report(warehouse) == {"Garden": 30.0}
    assert collect_dict(
        warehouse.customers.read(), "city", "effective_date", "expiry_date"
    ) == {
        "York": (day("2026-01-05"), day("2026-02-05")),
        "Bath": (day("2026-02-05"), None),
        "Leeds": (day("2026-03-01"), None),
    }

    late_order_and_city_change_df = make_order_feed(
        spark, orders[0], Order(4, "C2", "Hull")
    )
    load_new_orders(
        warehouse,
        late_order_and_city_change_df,
        make_product_catalogue(spark),
        LoadPolicy(look_back=3),
    )
    assert read_revenue_report(warehouse) == {"Garden": 40.0}
    current_customers_df = warehouse.customers.read().filter("is_current")
    assert collect_dict(current_customers_df, "customer_id", "city") == {
        "C1": "Bath",
        "C2": "Hull",
    }


def test_daily_run_writes_only_changed_dimension_rows(spark, warehouse, monkeypatch):
    def list_customer_files() -> set[Path]:
        return set(Path(warehouse.customers.table.folder).rglob("*"))

    orders = [Order(i, f"C{i}") for i in range(1, 51)]
    DailyRun(warehouse, "2026-01-06", retries=0).run(
        make_order_feed(spark, *orders), make_product_catalogue(spark)
    )
    files_before = list_customer_files()
    product_write_counts = track_write_counts(monkeypatch, "dim_product")
    repriced_df = make_product_catalogue(spark, HOSE, (*SAW[:3], 30.0))
    DailyRun(warehouse, "2026-01-07", retries=0).run(
        make_order_feed(spark, Order(51, product_id="P2")), repriced_df
    )
    assert (
        list_customer_files(),
        sum(product_write_counts),
        read_revenue_report(warehouse)["Tools"],
    ) == (files_before, 1, 30.0)

    customer_write_counts = track_write_counts(monkeypatch, "dim_customer")
    DailyRun(warehouse, "2026-01-08", retries=0).run(
        make_order_feed(spark, Order(52, "C7", "York")), repriced_df
    )
    assert sum(customer_write_counts) == 2
    assert collect_multiset(warehouse.customers.read(), "is_current") == {
        (True,): 50,
        (False,): 1,
    }


def test_daily_run_fails_when_stage_exhausts_retries(spark, warehouse, monkeypatch):
    daily_run = DailyRun(warehouse, "2026-01-06", retries=3, retry_delay=0)
    empty_df = make_order_feed(spark)
    monkeypatch.setattr(
        warehouse.mark, "read", fail_first_calls(warehouse.mark.read, times=3)
    )
    daily_run.run(empty_df, make_product_catalogue(spark))
    monkeypatch.setattr(
        warehouse.mark, "read", fail_first_calls(warehouse.mark.read, times=4)
    )
    with pytest.raises(Outage):
        daily_run.run(empty_df, make_product_catalogue(spark))


def test_large_load_writes_deduplicated_facts_without_rebalancing(
    shuffling, folder, monkeypatch
):
    warehouse = Warehouse(shuffling, folder)
    plans = []
    original_write = warehouse.facts.table.write_files
    monkeypatch.setattr(
        warehouse.facts.table,
        "write_files",
        lambda df: plans.append(get_physical_plan(df)) or original_write(df),
    )
    corrections = [
        Order(1, quantity=2, order_date=day("2026-02-05")),
        Order(2, product_id="P3"),
    ]
    warehouse.store_orders(
        make_order_feed(shuffling, Order(1), Order(2), Order(3), *corrections),
        make_product_catalogue(shuffling),
    )
    assert collect_dict(warehouse.facts.read(), "order_id", "month", "revenue") == {
        1: (2, 20.0),
        3: (1, 10.0),
    }
    (plan,) = plans
    assert "REBALANCE" not in plan and "row_number(), 1, Partial" in plan
    multi_decade_orders = (
        Order(year, order_date=day(f"{year}-01-05")) for year in range(1980, 2027)
    )
    assert should_repartition_by_month(make_order_feed(shuffling, *multi_decade_orders))


def test_load_compresses_staging_and_fact_files_with_zstd(
    spark, warehouse, monkeypatch
):
    staging_files = []
    monkeypatch.setattr(
        warehouse,
        "quarantine_rejects",
        lambda tagged_df: staging_files.extend(tagged_df.inputFiles()),
    )
    load_with_quality_gate(
        warehouse,
        make_order_feed(spark, Order(1)).withColumn("load_date", arrival_date()),
        make_product_catalogue(spark),
    )
    assert staging_files and read_revenue_report(warehouse) == {"Garden": 10.0}
    assert all(
        path.endswith(".zstd.parquet")
        for path in [*staging_files, *warehouse.facts.read().inputFiles()]
    )


def test_facts_with_frequent_product_keys_are_joined_without_shuffle(spark, warehouse):
    products_df = spark.range(5000).selectExpr(
        "id AS product_key", "concat('P', id) AS product_id"
    )
    facts_df = spark.range(20_000).selectExpr(
        "id AS order_id", "if(id % 20 = 0, id, id % 20) AS product_key"
    )
    star = Star(
        facts_df, products_df, warehouse.customers.read(), warehouse.dates.read()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = star.resolve("order_id", "product_id")
        assert count_shuffled_rows(joined_df) <= 5000 + 1000
        assert collect_multiset(joined_df) == collect_multiset(
            facts_df.join(products_df, "product_key", "left"), "order_id", "product_id"
        )


def test_large_catalogue_is_joined_once_and_matches_broadcast_path_on_edge_cases(
    spark, shuffling, folder, monkeypatch
):
    duplicates = [
        *[Order(1, customer_city=None, feed_seq=1)] * 2,
        Order(2),
        Order(2, product_id="P2", quantity=3),
    ]
    edge_cases = [
        Order(None),
        Order(3, product_id=None),
        Order(4, order_date=None),
        Order(5, None),
        Order(6, product_id="P9"),
    ]
    orders = [*duplicates, *edge_cases, Order(7, product_id="P3")]
    products = (HOSE, SAW, ("P3", None, None, None))
    broadcast_warehouse = Warehouse(spark, f"{folder}/small")
    shuffle_warehouse = Warehouse(shuffling, f"{folder}/large")
    input_files = []
    original_write = shuffle_warehouse.facts.table.write_files
    monkeypatch.setattr(
        shuffle_warehouse.facts.table,
        "write_files",
        lambda df: input_files.extend(df.inputFiles()) or original_write(df),
    )
    for target in (broadcast_warehouse, shuffle_warehouse):
        log_entry = load_new_orders(
            target,
            make_order_feed(target.spark, *orders),
            make_product_catalogue(target.spark, *products),
        )
        assert log_entry == RunLog(1, 0, 9, 7, 2, 2, 3, 7, False)
    assert input_files and not any("dim_product" in path for path in input_files)
    assert collect_dict(shuffle_warehouse.facts.read(), "order_id", "revenue") == {
        1: 10.0,
        2: 75.0,
        7: None,
    }
    assert collect_multiset(shuffle_warehouse.facts.read()) == collect_multiset(
        broadcast_warehouse.facts.read()
    )
    assert collect_multiset(shuffle_warehouse.quarantine.read()) == collect_multiset(
        broadcast_warehouse.quarantine.read()
    )


def test_large_catalogue_uses_highest_existing_product_key_and_rejects_delisted_products(
    shuffling, folder
):
    warehouse = Warehouse(shuffling, folder)
    existing_products_df = make_df(
        shuffling, schemas.DIM_PRODUCT, [(1, *HOSE), (2, *HOSE), (3, *SAW)]
    )
    warehouse.products.overwrite(existing_products_df, **{RESERVED_KEY_PROPERTY: 3})
    orders_df = make_order_feed(shuffling, Order(1), Order(2, product_id="P2"))
    load_new_orders(
        warehouse, orders_df, make_product_catalogue(shuffling, (*HOSE[:3], 12.0))
    )
    assert collect_dict(
        warehouse.facts.read(), "order_id", "product_key", "revenue"
    ) == {1: (2, 12.0)}
    assert collect_dict(warehouse.quarantine.read(), "order_id", "reject_reason") == {
        2: "unknown_product"
    }


def test_load_without_loadable_orders_assigns_no_product_keys(shuffling, folder):
    warehouse = Warehouse(shuffling, folder)
    orders_df = make_order_feed(
        shuffling,
        Order(1, product_id="P9"),
        Order(2, quantity=0),
        Order(3, order_date=None),
    )
    assert load_new_orders(
        warehouse, orders_df, make_product_catalogue(shuffling)
    ) == RunLog(1, 0, 3, 1, 2, 1, 0, 3, False)
    assert warehouse.products.snapshot().version == 0


def test_load_extends_date_dimension_without_rescanning_loadable_rows(
    spark, warehouse, monkeypatch
):
    input_files_per_call = []
    original_extend_dates = warehouse.extend_dates
    monkeypatch.setattr(
        warehouse,
        "extend_dates",
        lambda dates_df: input_files_per_call.append(dates_df.inputFiles())
        or original_extend_dates(dates_df),
    )
    loadable_orders = [
        Order(1, order_date=day("1969-12-31")),
        Order(1),
        Order(2),
        Order(3, order_date=day("9999-12-31")),
    ]
    excluded_date = day("2026-03-03")
    invalid_orders = [
        Order(4, order_date=None),
        Order(5, "", order_date=excluded_date),
        Order(6, product_id=None, order_date=excluded_date),
    ]
    load_new_orders(
        warehouse,
        make_order_feed(spark, *loadable_orders, *invalid_orders),
        make_product_catalogue(spark),
    )
    assert input_files_per_call == [[]]
    expected_dates = {1: day("1969-12-31"), 2: day("2026-01-05"), 3: day("9999-12-31")}
    assert collect_dict(warehouse.dates.read(), "date_key", "date") == expected_dates
    assert collect_dict(warehouse.facts.read(), "order_id", "date_key") == {
        1: 2,
        2: 2,
        3: 3,
    }


def test_daily_run_reuses_prices_and_dates_from_validation_of_latest_records(
    shuffling, folder
):
    superseded_order = Order(2, order_date=day("2025-12-24"))
    duplicates = [
        *[Order(1, customer_city=None, feed_seq=1)] * 2,
        superseded_order,
        Order(2, product_id="P2"),
    ]
    orders_df = make_order_feed(
        shuffling,
        *duplicates,
        Order(3, order_date=None),
        Order(4, product_id=None),
        Order(5, None),
    )
    warehouse = Warehouse(shuffling, folder)
    daily_run = DailyRun(warehouse, "2026-01-06", retries=0)
    valid_df, stats = daily_run.validate(
        daily_run.ingest(orders_df)[1], make_product_catalogue(shuffling), 0
    )
    assert collect_dict(valid_df, "order_id", *PRICING_COLUMNS) == {
        1: (1, 10.0),
        2: (2, 25.0),
    }
    assert collect_multiset(epoch_days_to_order_dates(shuffling, stats.days)) == {
        (day("2026-01-05"),): 1
    }

    assert daily_run.run(orders_df, make_product_catalogue(shuffling)) == RunLog(
        1, 0, 7, 4, 3, 0, 2, 2, False
    )
    assert collect_multiset(warehouse.dates.read(), "date") == {(day("2026-01-05"),): 1}
    assert (read_revenue_report(warehouse), warehouse.quarantine.read().count()) == (
        {"Garden": 10.0, "Tools": 25.0},
        3,
    )


def test_facts_with_expired_customer_versions_are_counted_in_one_scan_without_shuffle(
    spark, warehouse
):
    category_expr = (
        "CASE id WHEN 0 THEN 'Toys' WHEN 1 THEN NULL ELSE 'Tools' END AS category"
    )
    warehouse.products.overwrite(
        spark.range(20_000).selectExpr("id AS product_key", category_expr)
    )
    customer_versions = [
        (0, "C1", True),
        (1, "C1", False),
        (2, None, False),
        (3, "C2", False),
    ]
    warehouse.customers.overwrite(
        make_df(
            spark,
            "customer_key bigint, customer_id string, is_current boolean",
            customer_versions,
        )
    )
    facts = [(*Fact(i, i % 5, i % 5), 2026, 1) for i in range(5000)]
    warehouse.upsert_facts(
        make_df(
            spark, FACT_TABLE_SCHEMA, [*facts, (*Fact(5000, product_key=-1), 2026, 1)]
        )
    )
    warehouse.refresh_report()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        report_df = _build_category_run_report(warehouse, "2026-02-01")
        assert (
            get_physical_plan(report_df).count(
                "struct<product_key:bigint,customer_key:bigint>"
            )
            == 1
        )
        assert count_shuffled_rows(report_df) <= 20_000 + 100
        counts = collect_dict(report_df, "category", "orders", "history_orders")
    assert counts == {"Toys": (1000, 0), None: (1000, 1000), "Tools": (3000, 1000)}
