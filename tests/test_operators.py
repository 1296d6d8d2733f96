"""Tests for the generic operators against brute-force results, on skewed data where one key has about half the rows."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, pairwise

import pytest

from tests.builders import make_df
from tests.support import (
    MANY_PARTITIONS_CONF,
    collect_multiset,
    largest_task_share,
    collect_dict,
    get_physical_plan,
    count_column_scans,
    settings,
)
from tillhouse.functions.money import cents
from tillhouse.operators.graph import resolve_chains, find_connected_components
from tillhouse.operators.joins import (
    Lookup,
    as_of_join,
    lookup,
    join_lookups,
    prefilter_by_batch_keys,
    unseen,
)
from tillhouse.operators.numbering import add_row_numbers, running_total
from tillhouse.operators.skew import estimate_salt_buckets
from tillhouse.operators.winners import flag_latest_records, get_latest_records

ROW_SCHEMA = "key string, feed_seq bigint"


@pytest.fixture(scope="module")
def skewed() -> list[tuple[str | None, int]]:
    rng = random.Random(1)
    keys = [*["hot"] * 100, None, *(f"k{i}" for i in range(99))]
    return [(rng.choice(keys), feed_seq) for feed_seq in rng.sample(range(4000), 4000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(each_session, skewed, how):
    df = make_df(each_session, ROW_SCHEMA, skewed)
    lookup_df = make_df(
        each_session,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("idle", 5)],
    )
    assert collect_multiset(lookup(df, lookup_df, ["key"], how)) == collect_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_supports_null_safe_join(each_session):
    df = make_df(
        each_session, ROW_SCHEMA, [(None, feed_seq) for feed_seq in range(200)]
    )
    lookup_df = make_df(each_session, "key string, value int", [(None, 4)])
    assert collect_multiset(
        lookup(df, lookup_df, ["key"], nulls_match=True), "value"
    ) == {(4,): 200}


def test_lookup_broadcasts_only_tables_below_size_threshold(spark, skewed):
    df = make_df(spark, ROW_SCHEMA, skewed)
    small_df, large_df = (spark.range(size).toDF("feed_seq") for size in (10, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, small_df, ["feed_seq"]))
    assert "Broadcast" not in get_physical_plan(lookup(df, large_df, ["feed_seq"]))


def test_hot_keys_are_detected_regardless_of_partition_layout(spark):
    key_exprs = {
        "spread": "if(id % 20 = 0, -1, id)",
        "clustered": "if(id < 5000, -1, id)",
        "even": "id % 1000",
    }
    df = spark.range(0, 100_000, 1, 70).selectExpr(
        *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )
    spread_buckets, clustered_buckets, even_buckets = estimate_salt_buckets(
        df, [[name] for name in key_exprs]
    )
    assert (
        collect_multiset(df.filter(spread_buckets > 1), "spread")
        == collect_multiset(df.filter(clustered_buckets > 1), "clustered")
        == {(-1,): 5000}
    )
    assert even_buckets is None


def test_salt_buckets_are_capped_by_row_count_with_many_shuffle_partitions(spark):
    uniform_df = spark.range(10_000).selectExpr("id % 5000 AS key")
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 5000) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert estimate_salt_buckets(uniform_df, [["key"]]) == [None]
        (salt_buckets,) = estimate_salt_buckets(skewed_df, [["key"]])
    keys_df = spark.range(-1, 5000).toDF("key").withColumn("slices", salt_buckets)
    assert collect_multiset(keys_df.filter("slices > 1")) == {(-1, 50): 1}


def test_rows_and_column_order_are_independent_of_broadcast_threshold(spark):
    df = spark.range(9000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "map('n', id) AS tags", "id AS `odd.name`"
    )
    large_df = spark.range(50_000).selectExpr("id AS key", "-id AS from_large")
    small_df = spark.range(3).selectExpr("id AS key", "id AS from_small")
    results = []
    for threshold in ("-1", "20k", "10m"):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined_df = join_lookups(
                df, [Lookup(large_df, ["key"]), Lookup(small_df, ["key"])]
            )
            assert joined_df.columns == [*df.columns, "from_large", "from_small"]
            results.append(sorted(joined_df.collect(), key=lambda row: row["odd.name"]))
    assert results[0] == results[1] == results[2]
    assert (
        flag_latest_records(df, ["key"], ["`odd.name`"]).filter("is_latest").count()
        == 4501
    )


def test_hot_key_is_distributed_across_tasks(shuffling, skewed):
    df = make_df(shuffling, ROW_SCHEMA, skewed)
    lookup_df = make_df(
        shuffling, "key string, since bigint, value int", [("hot", 0, 1)]
    )
    with settings(shuffling, MANY_PARTITIONS_CONF):
        assert largest_task_share(df.join(lookup_df, "key", "left")) > 0.45
        assert largest_task_share(lookup(df, lookup_df, ["key"])) < 0.15
        assert (
            largest_task_share(
                as_of_join(df, lookup_df, "key", at="feed_seq", since="since")
            )
            < 0.15
        )
        assert largest_task_share(flag_latest_records(df, ["key"])) < 0.15


def test_small_batch_prefilters_large_table_without_shuffle(spark):
    existing_df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
    batch_df = make_df(spark, "id bigint", [(7,), (None,), (-1,)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        filtered_df = prefilter_by_batch_keys(existing_df, batch_df, ["id"])
        assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
        assert collect_multiset(filtered_df) == {(7,): 1, (None,): 1}
        assert collect_multiset(
            unseen(batch_df.union(batch_df), existing_df, ["id"])
        ) == {(-1,): 1}
        assert prefilter_by_batch_keys(existing_df, existing_df, ["id"]) is existing_df


def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, skewed):
    entries = [(key, since) for key in ("hot", "k1") for since in (100, 101, 2500)]
    timeline_df = make_df(
        spark,
        "key string, since bigint, value bigint",
        [(*entry, entry[1]) for entry in entries],
    )
    expected = {
        feed_seq: max(
            (
                since
                for entry_key, since in entries
                if entry_key == key and since <= feed_seq
            ),
            default=None,
        )
        for key, feed_seq in skewed
    }
    joined_df = as_of_join(
        make_df(spark, ROW_SCHEMA, skewed),
        timeline_df,
        "key",
        at="feed_seq",
        since="since",
    )
    assert collect_dict(joined_df, "feed_seq", "value") == expected


def test_latest_record_per_key_is_selected_with_map_side_deduplication(spark, skewed):
    latest_seq_by_key = dict(sorted(skewed, key=lambda row: row[1]))
    df = make_df(spark, ROW_SCHEMA, skewed * 2)
    assert (
        collect_dict(get_latest_records(df, ["key"]), "key", "feed_seq")
        == latest_seq_by_key
    )
    assert (
        collect_dict(
            flag_latest_records(df, ["key"]).filter("is_latest"), "key", "feed_seq"
        )
        == latest_seq_by_key
    )
    assert "row_number(), 1, Partial" in get_physical_plan(
        get_latest_records(df, ["key"])
    )


def test_row_numbers_and_running_totals_continue_across_partitions(spark, skewed):
    df = make_df(spark, ROW_SCHEMA, skewed)
    ordered_seqs = [
        feed_seq
        for _, feed_seq in sorted(skewed, key=lambda row: (row[0] or "", row[1]))
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = add_row_numbers(df, ["key", "feed_seq"], "place", after=2**40)
        totals_df = running_total(df, ["key", "feed_seq"], "feed_seq")
    assert len(numbered_df.inputFiles()) == 16
    assert collect_dict(numbered_df, "place", "feed_seq") == dict(
        enumerate(ordered_seqs, 2**40 + 1)
    )
    assert collect_dict(totals_df, "position", "running_total") == dict(
        enumerate(accumulate(ordered_seqs), 1)
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = {
        **{node: node + 1 for node in range(40)},
        50: 51,
        51: 52,
        52: 50,
        53: 50,
        60: 33,
    }

    def follow_chain(node: int) -> tuple[int | None, int | None]:
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    resolved_df = resolve_chains(make_df(spark, "node int, target int", edges.items()))
    assert collect_dict(resolved_df, "node", "target", "hops") == {
        node: follow_chain(node) for node in edges
    }


def test_connected_components_use_smallest_node_as_root(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 130)
    path = nodes[:60]
    cycle = nodes[60:70]
    star = nodes[70:]
    edges = [
        *pairwise(path),
        *pairwise([*cycle, cycle[0]]),
        *((node, max(star)) for node in star),
        (None, path[0]),
    ]
    expected = {
        node: min(component)
        for component in (path, cycle, star)
        for node in component
        if node != min(component)
    }
    assert (
        collect_dict(
            find_connected_components(make_df(spark, "a int, b int", edges * 2)),
            "node",
            "root",
        )
        == expected
    )


def test_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(4)
    amounts = [
        0.125,
        -0.125,
        0.004999999999999999,
        1e15,
        *(rng.randint(-9999, 9999) / 1000 for _ in range(500)),
    ]
    expected = Counter(
        (int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP)),) for amount in amounts
    )
    invalid_amounts = [None, float("nan"), float("inf"), float("-inf")]
    df = make_df(
        spark, "revenue double", [(amount,) for amount in amounts + invalid_amounts]
    )
    assert collect_multiset(df.select(cents().alias("cents"))) == expected + Counter(
        {(0,): len(invalid_amounts)}
    )


@pytest.mark.parametrize(("how", "nulls_match"), [("inner", True), ("left", False)])
def test_broadcasting_frequent_keys_of_large_table_preserves_join_result(
    spark, how, nulls_match
):
    key_expr = "CASE id % 8 WHEN 0 THEN id WHEN 1 THEN NULL WHEN 2 THEN -1 WHEN 3 THEN id % 50 ELSE 7 END AS key"
    df = spark.range(6000).selectExpr(key_expr, "id AS `odd.name`")
    lookup_df = spark.range(10_000).selectExpr(
        "nullif(id % 5000, 0) AS key", "id AS value"
    )
    baseline_lookup = Lookup(lookup_df, ["key"], how, nulls_match)
    expected = Counter(join_lookups(df, [baseline_lookup]).collect())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = join_lookups(df, [baseline_lookup._replace(favourites=True)])
        assert "BroadcastHashJoin" in get_physical_plan(
            joined_df
        ) and "SortMergeJoin" in get_physical_plan(joined_df)
        assert Counter(joined_df.collect()) == expected


def test_single_scan_finds_frequent_keys_and_unmatched_hot_keys(spark, folder):
    key_expr = (
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 300 END AS stored_key"
    )
    spark.range(0, 9000, 1, 8).selectExpr(key_expr, "id").write.parquet(folder)
    df = spark.read.parquet(folder).withColumnRenamed("stored_key", "key")
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    results = []
    lookups = [Lookup(lookup_df, ["key"], favourites=True)]
    with settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": "20k"}
    ):
        assert (
            count_column_scans(
                spark, lambda: results.append(join_lookups(df, lookups)), "stored_key"
            )
            == 1
        )
        assert largest_task_share(results[0]) < 1 / 3
        assert collect_multiset(results[0]) == collect_multiset(
            df.join(lookup_df, "key", "left")
        )
        assert not collect_multiset(join_lookups(df.filter("id < 0"), lookups))
