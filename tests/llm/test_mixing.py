"""Tests for source mixing: per-source targets, length-adjusted sampling rates and rounding to copy counts."""

import random
from collections import Counter, defaultdict

import pytest

from tests.builders import make_df
from tests.support import MANY_PARTITIONS_CONF, collect_multiset, collect_dict, settings
from tillhouse.llm.mixing import cyclic_weights, mix_sources, explode_copies
from tillhouse.llm.queries import source_mix
from tillhouse.llm.tables import read_table

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHT_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    """Allocate ``total`` by weight, capping each source at three times its size and redistributing the excess."""
    capped = {}
    while len(capped) < len(sizes):
        uncapped = [source for source in sizes if source not in capped]
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def assert_targets_met(rows: list, weights: dict) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        source_rows = by_source[source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(target)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.01
        )
        assert all(
            abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in source_rows
        )


@pytest.fixture(scope="module")
def sized() -> list[tuple[int, str | None, int]]:
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "tiny", None], [40, 20, 20, 15, 1, 4], k=4000
    )
    return [
        (doc_id, source, int(rng.lognormvariate(5 + (source == "b"), 1.2)))
        for doc_id, source in enumerate(sources)
    ]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    docs = make_df(
        spark,
        "source string",
        [(name,) for name in (None, "😀", "￿", "a", "B", "", "a")],
    )
    expected = {"": 5, "B": 2, "a": 1, "￿": 5, "😀": 2, None: 1}
    assert collect_dict(cyclic_weights(docs, (5, 2, 1)), "source", "weight") == expected


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(1, "a", 10), (2, "b", 150), (3, "c", 840), (4, "d", 0)],
    )
    result = mix_sources(docs, cyclic_weights(docs, (5, 2, 1)), size_column="tokens")
    expected = {"a": (30, 3), "b": (450, 3), "c": (520, 1), "d": (0, 0)}
    assert collect_dict(result, "source", "target", "copies") == expected


def test_mix_meets_targets_and_is_deterministic(spark, shuffling, sized):
    weights = {"hot": 1.0, "b": 5.0, "Z": 2.0, "é": 5.0, "tiny": 2.0, None: 1.0}

    def run_mix(session, num_partitions: int) -> list:
        docs = make_df(session, SIZED_DOCUMENT_SCHEMA, sized).repartition(
            num_partitions
        )
        return sorted(
            mix_sources(
                docs,
                make_df(session, WEIGHT_SCHEMA, weights.items()),
                size_column="tokens",
            ).collect()
        )

    rows = run_mix(spark, 2)
    assert_targets_met(rows, weights)
    with settings(shuffling, MANY_PARTITIONS_CONF):
        assert [row.copies for row in run_mix(shuffling, 7)] == [
            row.copies for row in rows
        ]


def test_upweighting_long_document_source_preserves_length_distribution(spark):
    doc_specs = [
        ("long", 2000, 30),
        ("long", 100, 200),
        ("short", 2000, 10),
        ("short", 100, 600),
    ]
    rows = [(source, size) for source, size, count in doc_specs for _ in range(count)]
    docs = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    tokens_by_size = Counter()
    for row in mix_sources(
        docs,
        make_df(spark, WEIGHT_SCHEMA, [("long", 3.0), ("short", 1.0)]),
        size_column="tokens",
    ).collect():
        tokens_by_size[row.size] += row.size * row.rate
    assert tokens_by_size[2000] / tokens_by_size.total() == pytest.approx(
        0.5, abs=0.01
    ), "one rate for each source would give 0.625"


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (None, None, "a b"),
        (None, None, "a b"),
        (1, None, None),
        (2, None, " "),
        (3, "unlisted", "a b c d"),
    ]
    docs = make_df(spark, "doc_id bigint, source string, text string", rows)
    result = mix_sources(
        docs, make_df(spark, WEIGHT_SCHEMA, [(None, 1.0), ("absent", 1.0)])
    )
    assert collect_multiset(result, "doc_id", "size", "copies") == {
        (None, 2, 2): 2,
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 4, 0): 1,
    }
    assert collect_multiset(explode_copies(result), "doc_id", "text") == {
        (None, "a b"): 4
    }


def test_job_meets_targets_on_sample_documents(spark, sample_dir):
    sources_df = read_table(spark, sample_dir, "documents").select("doc_id", "source")
    rows = source_mix(spark, sample_dir).join(sources_df, "doc_id").collect()
    assert len(rows) == sources_df.count() and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_targets_met(
        rows,
        {
            name: (5, 2, 1)[n % 3]
            for n, name in enumerate(sorted({row.source for row in rows}))
        },
    )
