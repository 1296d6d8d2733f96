"""Test reports against hand-computed results on small datasets covering ties, nulls and boundary values."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date, datetime

import pytest

from tests.awkward_data import write_tables
from tests.builders import HOSE, SAW, Fact, Order
from tests.support import collect_multiset, day
from tillhouse.jobs import discover_jobs
from tillhouse.storage.table import Table

PRODUCTS = [
    (1, *HOSE),
    (2, *SAW),
    (3, "P3", "Rake", "Garden", 1.0),
    (4, "P4", None, None, None),
]
DATES = [
    (1, day("2025-12-30")),
    (2, day("2026-01-01")),
    (3, day("2026-03-01")),
    (4, day("2026-12-01")),
    (5, None),
]


def january_date(number: int) -> date:
    return date(2026, 1, number)


def arrived(number: int, order_id: int | None = 1, **values: object) -> Order:
    """Build an order received on the given day of January 2026."""
    return Order(order_id, received_at=datetime(2026, 1, number, 23, 59), **values)


def version(
    customer_key: int,
    customer_id: str | None,
    city: str | None = None,
    start="2025-01-01",
    end=None,
) -> tuple:
    return (
        customer_key,
        customer_id,
        city,
        None,
        day(start),
        end and day(end),
        end is None,
    )


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., Counter]:
    """Return a function that runs a job on the given tables. Orders and id changes get 1-based sequence numbers."""

    def run_job(
        job_name: str,
        orders: Sequence[Order] = (),
        facts: Sequence[Fact] = (),
        options=None,
        **tables,
    ) -> Counter:
        base_tables = {
            "raw_orders": [
                order._replace(feed_seq=order.feed_seq or seq)
                for seq, order in enumerate(orders, 1)
            ],
            "raw_products": [(*HOSE, 1), (*SAW, 2), (None, None, None, None, 3)],
            "stored_facts": [fact[:6] for fact in facts],
            "stored_products": PRODUCTS,
            "stored_dates": DATES,
            "customer_id_changes": [
                (*change, seq)
                for seq, change in enumerate(tables.pop("id_changes", ()), 1)
            ],
        }
        return collect_multiset(
            discover_jobs()[job_name](
                spark, write_tables(tmp_path, base_tables | tables), **(options or {})
            )
        )

    return run_job


def test_reason_breakdown_counts_failures_masked_by_earlier_rules(run):
    orders = [
        arrived(1),
        *[arrived(1, customer_id=" ", quantity=0)] * 2,
        arrived(1, product_id="p1"),
        arrived(2),
    ]
    assert run("dq_reason_breakdown", orders) == Counter(
        [
            (january_date(1), "missing_customer_id", 2, 2, 0.5),
            (january_date(1), "invalid_quantity", 0, 2, 0.0),
            (january_date(1), "unknown_product", 1, 1, 0.25),
        ]
    )


def test_reject_spike_requires_more_than_twice_the_trailing_14_day_rate(run):
    rejects_by_day = {1: 1, 15: 2, 30: 0, 31: 1}
    orders = [
        arrived(number, quantity=int(i >= rejects))
        for number, rejects in rejects_by_day.items()
        for i in range(4)
    ]
    assert run("dq_reject_spikes", orders) == Counter(
        [
            (january_date(1), 0.25, None, False),
            (january_date(15), 0.5, 0.25, False),
            (january_date(30), 0.0, None, False),
            (january_date(31), 0.25, 0.0, True),
        ]
    )


def test_reconciliation_counts_each_input_row_once(run):
    invalid_orders = [arrived(1, None, quantity=0), arrived(1, None, product_id=None)]
    invalid_orders.append(arrived(1, product_id=None, order_date=None))
    orders = [
        *invalid_orders,
        arrived(1),
        *[arrived(2, feed_seq=8)] * 2,
        arrived(2, order_date=None, feed_seq=9),
    ]
    expected = [
        (january_date(1), 4, 1, 1, 1, 0, 1, 0),
        (january_date(2), 3, 0, 0, 0, 1, 1, 1),
    ]
    assert run("batch_reconcile", orders) == Counter(expected)


def test_only_valid_rows_advance_the_watermark(run):
    orders = [
        arrived(1, 5),
        arrived(1, 9, quantity=0),
        arrived(1, 0),
        arrived(3, 5),
        arrived(3, None),
        arrived(4, 6),
    ]
    expected = [
        (january_date(1), 0, 5, 2, 1, 0),
        (january_date(3), 5, 5, 0, 1, 1),
        (january_date(4), 5, 6, 1, 0, 0),
    ]
    assert run("daily_mark_history", orders) == Counter(expected)


def test_catch_up_includes_late_orders_at_or_below_the_daily_watermark(run):
    orders = [
        arrived(1, 5),
        arrived(1, 4),
        arrived(2, 5, quantity=7),
        arrived(2, 3),
        arrived(2, 6),
    ]
    orders.append(arrived(2, 4, quantity=0))
    expected = [
        (5, "C1", "Leeds", "P1", 7, january_date(5), "update"),
        (3, "C1", "Leeds", "P1", 1, january_date(5), "insert"),
    ]
    assert run("late_order_catch_up", orders) == Counter(expected)


def test_unknown_product_matching_ignores_surrounding_spaces_and_case(run):
    padded_orders = [
        arrived(3, product_id=" p1"),
        arrived(1, product_id=" p1"),
        arrived(2, None, product_id=" p1"),
    ]
    orders = [
        *padded_orders,
        arrived(2, None, product_id="\tP1"),
        arrived(1, product_id=None),
        arrived(1),
    ]
    expected = [
        (" p1", 3, 1, january_date(1), january_date(3), "P1"),
        ("\tP1", 1, 0, january_date(2), january_date(2), None),
    ]
    assert run("unknown_products", orders) == Counter(expected)


def test_duplicate_audit_distinguishes_redeliveries_from_conflicting_versions(run):
    orders = [
        Order(1),
        Order(1, feed_seq=1),
        Order(1),
        Order(2),
        Order(2, "C1", None, quantity=2),
    ]
    orders += map(Order, [3, None, None])
    assert run("duplicate_order_audit", orders) == Counter(
        [(1, 3, 2, 1, ""), (2, 2, 2, 2, "customer_city,quantity")]
    )


def test_lag_profile_groups_by_arrival_week(run):
    orders = [
        *map(arrived, (4, 5, 6, 7)),
        *[arrived(11, feed_seq=9)] * 3,
        arrived(5, order_date=None),
    ]
    expected = [
        (day("2025-12-29"), 1, 1, 0, -1, -1, -1, -1),
        (january_date(5), 4, 0, 2, 1, 6, 6, 6),
    ]
    assert run("arrival_lag_profile", orders) == Counter(expected)


def test_outliers_are_strictly_more_than_ten_deviations_above_the_median(run):
    orders = [Order(None, quantity=quantity) for quantity in (2, 2, 2, 12, 13, 0)]
    assert run("quantity_outliers", orders) == {(5, None, "P1", 13, 2, 0): 1}


def test_column_profile_sorts_numerically_and_breaks_ties_by_lowest_value(run):
    orders = [Order(10, "", None), Order(9, "b", None), Order(None, "b", None)]
    assert run("column_profile", orders) >= Counter(
        [
            ("order_id", 3, 1, 2, "9", "10", "9", 1),
            ("customer_id", 3, 0, 2, "", "b", "b", 2),
            ("customer_city", 3, 3, 0, None, None, None, 0),
        ]
    )


def test_dim_customer_uses_city_from_latest_valid_order(run):
    orders_a = [
        Order(1, "a", "York"),
        Order(2, "a", None),
        Order(3, "a", "Hull", order_date=None),
    ]
    orders_b = [
        Order(4, "B", "Bath", order_date=january_date(6)),
        Order(5, "B", "bath"),
        Order(6, "B", "Ely", quantity=0),
    ]
    assert run("dim_customer", orders_a + orders_b) == Counter(
        [(1, "B", "Bath", 2), (2, "a", None, 2)]
    )


def test_orphaned_foreign_keys_are_reported_per_dimension(run):
    facts = [Fact(7, 9, 9, 5, revenue=None), Fact(8, 9, 1, 9), Fact(9, 4, 1, 5)]
    expected = [
        ("product", 9, 2, 7, 10.0),
        ("customer", 9, 1, 7, None),
        ("date", 9, 1, 8, 10.0),
    ]
    assert run(
        "fk_orphans", facts=facts, stored_customers=[version(1, None)]
    ) == Counter(expected)


def test_scd2_from_orders_uses_highest_order_id_per_day(run):
    order_specs = [
        (2, "York", 1),
        (1, "Hull", 1),
        (None, "Hull", 1),
        (3, "York", 2),
        (4, None, 3),
        (5, "York", 4),
    ]
    orders = [
        Order(order_id, "C1", city, order_date=january_date(number))
        for order_id, city, number in order_specs
    ]
    assert run("scd2_from_orders", orders) == Counter(
        [
            ("C1", "York", january_date(1), january_date(3), False),
            ("C1", None, january_date(3), january_date(4), False),
            ("C1", "York", january_date(4), None, True),
        ]
    )


def test_backdated_change_overrides_stored_version_with_same_effective_date(run):
    customers = [
        version(1, "C1", "York", "2026-01-01", "2026-01-09"),
        version(2, "C1", "Hull", "2026-01-09"),
    ]
    customers.append(version(3, None))
    changes = [("Bath", january_date(1)), ("Hull", january_date(5)), ("Ely", None)]
    feed = [
        ("C1", city, None, effective_date, january_date(20), seq)
        for seq, (city, effective_date) in enumerate(changes)
    ]
    assert run(
        "scd2_backdated_changes", stored_customers=customers, customer_feed=feed
    ) == Counter(
        [
            ("C1", "Bath", january_date(1), january_date(5), False),
            ("C1", "Hull", january_date(5), january_date(20), False),
            ("C1", "Ely", january_date(20), None, True),
        ]
    )


def test_month_end_snapshot_excludes_versions_expiring_that_day(run):
    customers = [
        version(1, "C1", "York", "2025-10-31", "2025-11-30"),
        version(2, "C2", "York", "2025-10-01"),
        version(3, "C2", None, "2025-11-15", "2025-12-01"),
        version(4, None, "York"),
    ]
    counts = [
        ("2025-10-31", "York", 2),
        ("2025-11-30", None, 1),
        ("2025-12-31", "York", 1),
    ]
    expected = [
        (day(month_end), city, None, customer_count)
        for month_end, city, customer_count in counts
    ]
    assert run("scd2_month_end_snapshots", stored_customers=customers) == Counter(
        expected
    )


def test_asof_join_matches_on_order_date_and_falls_back_to_earliest_version(run):
    changes = [("Ely", 3, 1), ("York", 3, 2), ("Hull", 6, 0)]
    feed = [
        ("C1", city, None, None, january_date(number), feed_seq)
        for city, number, feed_seq in changes
    ]
    orders = [
        *(Order(number, order_date=january_date(number)) for number in (2, 5, 6)),
        Order(9, "c1"),
    ]
    assert run("fact_asof_customer", orders, customer_feed=feed) == Counter(
        [
            (2, "C1", january_date(2), "York", None, january_date(3), True),
            (5, "C1", january_date(5), "York", None, january_date(3), False),
            (6, "C1", january_date(6), "Hull", None, january_date(6), False),
            (9, "c1", january_date(5), None, None, None, False),
        ]
    )


def test_relink_writes_all_facts_and_updates_only_those_matching_another_version(
    spark, run, folder
):
    customers = [
        version(1, "C1", end="2026-01-01"),
        version(2, "C1", start="2026-01-01", end="2026-03-01"),
    ]
    facts = [Fact(key, customer_key=1, date_key=key) for key in (1, 2, 3, 5)]
    repairs = run(
        "fact_relink_customers",
        facts=facts,
        stored_customers=customers,
        options={"output_dir": folder},
    )
    assert repairs == {(2, "C1", january_date(1), 1, 2): 1}
    relinked_df = Table(spark, f"{folder}/fact_sales").read()
    assert collect_multiset(relinked_df) == Counter(
        fact._replace(customer_key=1 + (fact.order_id == 2))[:6] for fact in facts
    )


def test_change_feed_excludes_unchanged_and_superseded_rows(run):
    batches = [
        Fact(1, revenue=5.0),
        Fact(1, revenue=None, feed_seq=2),
        Fact(2, feed_seq=3),
    ]
    batches.append(Fact(2, quantity=4, load_date=january_date(2), feed_seq=0))
    assert run(
        "fact_change_feed", facts=[Fact(1, revenue=None)], fact_batches=batches
    ) == Counter(
        [
            (january_date(1), 2, "insert", *[None] * 5, 1, 1, 1, 1, 10.0),
            (january_date(2), 2, "update", 1, 1, 1, 1, 10.0, 1, 1, 1, 4, 10.0),
        ]
    )


def test_full_flow_recounts_reject_above_the_watermark_in_every_run(run):
    new_city_order = Order(3, "C1", "York", "P2", received_at=datetime(2026, 3, 1))
    assert run(
        "full_flow_report",
        [
            Order(1),
            Order(2, "C2", order_date=None),
            Order(9, quantity=0),
            new_city_order,
        ],
    ) == Counter(
        [
            (day("2026-03-01"), "Garden", 1, 0, 10.0, 1, 1 / 3),
            (day("2026-05-01"), "Garden", 1, 1, 10.0, 2, 0.5),
            (day("2026-05-01"), "Tools", 1, 0, 25.0, 2, 0.5),
            (day("2026-07-01"), "Garden", 1, 1, 10.0, 2, 1.0),
            (day("2026-07-01"), "Tools", 1, 0, 25.0, 2, 1.0),
        ]
    )


def test_full_flow_reports_no_rows_for_runs_before_the_first_order(run):
    late_order = Order(1, received_at=datetime(2026, 8, 1))
    assert run("full_flow_report", [late_order]) == {
        (day("2026-07-01"), "Garden", 1, 0, 10.0, 1, 0.0): 1
    }


def test_rollup_distinguishes_null_category_from_grand_total(run):
    facts = [
        Fact(1, 1, date_key=2),
        Fact(2, 1, date_key=3),
        Fact(3, 4, revenue=None),
        Fact(4, 9),
        Fact(5, date_key=5),
    ]
    assert run("revenue_rollup", facts=facts) == Counter(
        [
            ("month", "Garden", 2026, 1, 1, 1, 1, 10.0),
            ("month", "Garden", 2026, 3, 1, 1, 1, 10.0),
            ("year", "Garden", 2026, None, 2, 1, 2, 20.0),
            ("category", "Garden", None, None, 2, 1, 2, 20.0),
            ("month", None, 2025, 12, 1, 1, 1, None),
            ("year", None, 2025, None, 1, 1, 1, None),
            ("category", None, None, None, 1, 1, 1, None),
            ("total", None, None, None, 3, 2, 3, 20.0),
        ]
    )


def test_growth_is_null_when_baseline_month_is_missing_or_zero(run):
    facts = [Fact(key, date_key=key, revenue=10.0 * key) for key in (1, 2, 4)]
    facts += [Fact(5, 2, date_key=1, revenue=0.0), Fact(6, 2, date_key=2, revenue=60.0)]
    assert run("monthly_category_growth", facts=facts) == Counter(
        [
            ("Garden", 2025, 12, 10.0, None, None, 1.0),
            ("Garden", 2026, 1, 20.0, 2.0, None, 0.25),
            ("Garden", 2026, 12, 40.0, None, 4.0, 1.0),
            ("Tools", 2025, 12, 0.0, None, None, 0.0),
            ("Tools", 2026, 1, 60.0, None, None, 0.75),
        ]
    )


def test_trailing_week_spans_year_boundary_and_year_to_date_resets(run):
    facts = [
        Fact(1, revenue=0.125),
        Fact(2, date_key=2, revenue=1.0),
        Fact(3, date_key=2, revenue=float("inf")),
    ]
    assert run("daily_revenue_running", facts=facts) == Counter(
        [
            ("Garden", day("2025-12-30"), 13, 13, 13),
            ("Garden", day("2025-12-31"), 0, 13, 13),
            ("Garden", january_date(1), 100, 113, 100),
        ]
    )


def test_top_products_breaks_ties_by_lowest_product_key(run):
    products = [(key, *HOSE) for key in range(12)]
    facts = [Fact(key, key) for key in range(12)]
    expected = [(2025, "Garden", key + 1, key, "P1", 1, 1000) for key in range(10)]
    assert run(
        "top_products_per_category", facts=facts, stored_products=products
    ) == Counter(expected)


def test_abc_class_changes_when_preceding_share_reaches_threshold(run):
    facts = [
        Fact(key, key, revenue=revenue)
        for key, revenue in {9: 80.0, 1: 10.0, 2: 5.0, 3: 5.0, 4: -7.0}.items()
    ]
    expected = [
        (9, 8000, 1, 0.8, "A"),
        (1, 1000, 2, 0.9, "B"),
        (2, 500, 3, 0.95, "B"),
        (3, 500, 4, 1.0, "C"),
    ]
    assert run("product_abc_classes", facts=facts) == Counter(expected)


def test_revenue_is_reattributed_to_current_city_only_if_a_current_version_exists(run):
    customers = [
        version(1, "C1", "York", end="2026-01-01"),
        version(2, "C1", "Hull"),
        version(3, "C1", None),
    ]
    customers += [version(4, "C2", "Ely", end="2026-01-01"), version(5, None, "Ely")]
    facts = [Fact(key, customer_key=key) for key in (1, 4, 5)]
    expected = [
        ("York", 1, 10.0, 0, None),
        (None, 0, None, 1, 10.0),
        ("Ely", 1, 10.0, 1, 10.0),
    ]
    assert run(
        "revenue_city_then_and_now", facts=facts, stored_customers=customers
    ) == Counter(expected)


BUYERS = [
    version(1, "A"),
    version(2, "A"),
    version(3, "B"),
    version(4, "C"),
    version(5, None),
]
PURCHASES = [
    Fact(1, 1, 1, 1),
    Fact(2, 1, 2, 3),
    Fact(3, 1, 3, 1),
    Fact(4, 1, 4, 3, revenue=None),
    Fact(5, 1, 5, 4),
]


def test_rfm_assigns_equal_scores_to_equal_metrics(run):
    expected = [
        ("A", 0, 2, 2000, 2, 4, 4),
        ("B", 61, 1, 1000, 1, 1, 2),
        ("C", 0, 1, 0, 2, 1, 1),
    ]
    assert run("customer_rfm", facts=PURCHASES, stored_customers=BUYERS) == Counter(
        expected
    )


def test_cohort_retention_tracks_customers_across_scd2_versions(run):
    december = day("2025-12-01")
    expected = [
        (december, 0, 2, 1.0, 20.0),
        (december, 3, 1, 0.5, 10.0),
        (day("2026-03-01"), 0, 1, 1.0, None),
    ]
    assert run("cohort_retention", facts=PURCHASES, stored_customers=BUYERS) == Counter(
        expected
    )


def test_frequent_itemsets_deduplicate_basket_items_and_require_three_baskets(run):
    baskets = [(2, 9, 10), (2, 9, 10, 10, 4), (2, 9, 10, 4), (2, 10), (4, 4)]
    items = [
        (product_key, customer_key)
        for customer_key, basket in enumerate(baskets)
        for product_key in basket
    ]
    expected = [
        ("2,9", 2, 3, 0.6),
        ("2,10", 2, 4, 0.8),
        ("9,10", 2, 3, 0.6),
        ("2,9,10", 3, 3, 0.6),
    ]
    assert run(
        "frequent_product_sets", facts=[Fact(i, *item) for i, item in enumerate(items)]
    ) == Counter(expected)


def test_id_resolution_follows_latest_changes_and_flags_cycles(run):
    changes = [("a", "x"), ("a", "b"), ("a", None), ("b", "c"), ("c", "x"), ("c", "c")]
    changes += [("p", "q"), ("q", "r"), ("r", "q")]
    expected = [
        ("a", "c", 2, False),
        ("b", "c", 1, False),
        *((customer_id, None, None, True) for customer_id in "pqr"),
    ]
    assert run("customer_id_resolve", id_changes=changes) == Counter(expected)


def test_transitively_linked_ids_form_one_identity(run):
    changes = [("z", "B"), ("z", "A"), ("y", None)]
    result = run(
        "customer_identity_revenue",
        facts=PURCHASES,
        stored_customers=BUYERS,
        id_changes=changes,
    )
    assert result == Counter([("A", 3, 3, 30.0), ("C", 1, 1, None), ("y", 1, 0, None)])
