"""Tests for FactJournal, the fact table for frequent batches: upserts, versioning, rollback and compaction."""

import pytest

from tests.builders import Fact, batch
from tests.support import day, collect_dict
from tillhouse.maintenance.journal import FactJournal, MergeCounts

FIRST = day("2026-01-01")
SECOND = day("2026-01-02")
FIRST_BATCH = [
    Fact(order_id, revenue=1.0, load_date=FIRST, feed_seq=9) for order_id in (1, 2, 3)
]
SECOND_BATCH = [
    Fact(1, revenue=None, load_date=SECOND, feed_seq=2),
    Fact(1, revenue=7.0, load_date=SECOND),
]
EXPECTED_REVENUES = {1: None, 2: 1.0, 3: 1.0, 4: 10.0}


@pytest.fixture
def journal(spark, folder) -> FactJournal:
    journal = FactJournal(spark, folder)
    journal.start_from(batch(spark, Fact(1), Fact(2), Fact(4)))
    return journal


def revenue_by_order(facts_df) -> dict[int, float | None]:
    return collect_dict(facts_df, "order_id", "revenue")


def test_upsert_handles_duplicate_and_out_of_order_batches(spark, journal):
    for facts in (SECOND_BATCH, FIRST_BATCH, FIRST_BATCH):
        journal.upsert(batch(spark, *facts))
    assert revenue_by_order(journal.read()) == EXPECTED_REVENUES


def test_each_batch_logs_one_version_readable_as_of_its_load_date(spark, journal):
    merge_counts = [
        journal.upsert_counted(batch(spark, *facts))
        for facts in (FIRST_BATCH, FIRST_BATCH, SECOND_BATCH)
    ]
    assert merge_counts == [
        MergeCounts(1, 2, 0, 4),
        MergeCounts(0, 0, 3, 4),
        MergeCounts(0, 1, 0, 4),
    ]
    version_log = collect_dict(
        journal.version_log(), "version", "load_date", "row_count"
    )
    assert version_log == {1: (None, 3), 2: (FIRST, 4), 3: (SECOND, 4)}
    assert revenue_by_order(journal.read_as_of("2025-12-31")) == {
        1: 10.0,
        2: 10.0,
        4: 10.0,
    }
    assert revenue_by_order(journal.read_as_of(FIRST)) == {**EXPECTED_REVENUES, 1: 1.0}


def test_batch_rollback_preserves_later_batches(spark, journal):
    journal.upsert(batch(spark, *FIRST_BATCH, *SECOND_BATCH))
    assert collect_dict(journal.withdraw(FIRST), "order_id", "outcome") == {
        1: "kept",
        2: "restored",
        3: "removed",
    }
    assert revenue_by_order(journal.read()) == {1: None, 2: 10.0, 4: 10.0}


def test_compaction_preserves_rows_and_makes_compacted_batches_immutable(
    spark, journal
):
    journal.upsert(batch(spark, *FIRST_BATCH, *SECOND_BATCH))
    journal.fold(FIRST)
    assert journal.table.snapshot().partitions == {(None,), ("2026-01-02",)}
    with pytest.raises(ValueError, match="folded"):
        journal.withdraw(FIRST)
    with pytest.raises(ValueError, match="folded"):
        journal.upsert(batch(spark, Fact(2, load_date=FIRST)))
    assert revenue_by_order(journal.read()) == EXPECTED_REVENUES


def test_upsert_rejects_null_load_date(spark, journal):
    with pytest.raises(ValueError, match="load_date"):
        journal.upsert(batch(spark, Fact(1, load_date=None)))
