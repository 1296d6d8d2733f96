"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest

from tests.support import collect_multiset, query_duckdb
from tillhouse.analytics.queries import (
    approx_distinct_customers,
    approx_revenue_quantiles,
)
from tillhouse.quality.queries import approx_heavy_keys, audit_sample


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_heavy_keys_finds_all_heavy_hitters_and_excludes_rare_keys(
    spark, data_dir
):
    estimates = approx_heavy_keys(spark, data_dir).collect()
    for column in ("customer_id", "customer_city", "product_id"):
        exact_counts = Counter(
            value
            for (value,) in query_duckdb(data_dir, f"SELECT {column} FROM raw_orders")
        )
        total_rows = exact_counts.total()
        heavy_hitters = {
            row.value: row for row in estimates if row.column_name == column
        }
        assert {
            value
            for value in exact_counts
            if value is not None and exact_counts[value] >= 0.01 * total_rows
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= 0.005 * total_rows
            assert abs(row.estimated_rows - exact_counts[value]) <= 0.0025 * total_rows
            assert row.total_rows == total_rows


def test_approx_distinct_customers_is_within_five_percent_at_every_rollup_level(
    spark, data_dir
):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT category, year, month, count(*), count(DISTINCT customer_id)
        FROM customer_sales WHERE has_product GROUP BY category, ROLLUP (year, month)""",
    )
    approx_rows = approx_distinct_customers(spark, data_dir).collect()
    estimates = {(row.category, row.year, row.month): row for row in approx_rows}
    assert len(approx_rows) == len(exact_rows)
    for category, year, month, order_count, customer_count in exact_rows:
        row = estimates[category, year, month]
        assert (row.level, row.orders) == (
            "month" if month else "year" if year else "category",
            order_count,
        )
        assert abs(row.customers - customer_count) <= max(2, 0.05 * customer_count)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir,
        """SELECT category, year, list(revenue ORDER BY revenue)
        FROM category_sales WHERE isfinite(revenue) GROUP BY ALL""",
    )
    estimates = {
        (row.category, row.year): row
        for row in approx_revenue_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for category, year, revenues in exact_rows:
        row, order_count = estimates[category, year], len(revenues)
        assert row.orders == order_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(revenues, estimate) + 1
            max_rank = bisect_right(revenues, estimate)
            tolerance = order_count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * order_count <= max_rank + tolerance
            )


def test_audit_sample_is_uniform_and_deterministic_across_plans(
    spark, shuffling, data_dir
):
    sample = collect_multiset(
        audit_sample(spark, data_dir), "reject_reason", "feed_seq", "stratum_rows"
    )
    assert sample == collect_multiset(
        audit_sample(shuffling, data_dir), "reject_reason", "feed_seq", "stratum_rows"
    )
    assert set(sample.values()) == {1}
    strata_sql = "SELECT coalesce(reject_reason, 'clean'), list(DISTINCT feed_seq) FROM tagged GROUP BY ALL"
    for stratum, feed_seqs in query_duckdb(data_dir, strata_sql):
        stratum_size = len(feed_seqs)
        ranks = [
            rank
            for rank, feed_seq in enumerate(sorted(feed_seqs), 1)
            if (stratum, feed_seq, stratum_size) in sample
        ]
        assert len(ranks) == min(stratum_size, 100)
        assert stratum_size < 100 or 0.35 < mean(ranks) / stratum_size < 0.65
