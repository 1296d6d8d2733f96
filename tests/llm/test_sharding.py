"""Tests for the Feistel permutation and the shard assignment built on it."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support import MANY_PARTITIONS_CONF, collect_multiset, collect_dict, settings
from tillhouse.llm.queries import shard_assignments
from tillhouse.llm.sharding import assign_shards, permute, write_shards


def places(num_rows: int, num_shards: int) -> Counter:
    return Counter((i % num_shards, i // num_shards) for i in range(num_rows))


@pytest.mark.parametrize("count", [1, 2, 3, 5, 16, 17, 91, 1000, 9901])
def test_feistel_network_permutes_any_range(spark, count):
    permuted = (
        spark.range(count)
        .select(*(permute(col("id"), count, seed) for seed in range(3)))
        .collect()
    )
    assert all(
        sorted(column) == list(range(count)) for column in zip(*permuted, strict=True)
    )


def test_permutes_individual_indices_in_a_range_of_trillions(spark):
    count = 7 * 10**12 + 1
    permuted = {
        row[0]
        for row in spark.range(count - 1000, count)
        .select(permute(col("id"), count))
        .collect()
    }
    assert (
        len(permuted) == 1000
        and 0 <= min(permuted) < count / 100
        and count * 0.99 < max(permuted) < count
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(0, 9000, 3).toDF("doc_id")
    baseline = collect_dict(assign_shards(docs, 7), "doc_id", "shard", "slot")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            collect_dict(
                assign_shards(docs.repartition(5), 7), "doc_id", "shard", "slot"
            )
            == baseline
        )
    reseeded = collect_dict(assign_shards(docs, 7, seed=1), "doc_id", "shard", "slot")
    assert Counter(baseline.values()) == Counter(reseeded.values()) == places(3000, 7)
    assert sum(baseline[doc_id] == reseeded[doc_id] for doc_id in baseline) < 10
    assert (
        abs(np.corrcoef(list(baseline), [slot for _, slot in baseline.values()])[0, 1])
        < 0.06
    )


def test_null_ids_duplicate_ids_and_duplicate_rows_get_unique_slots(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "a"), (None, None), (1, "b"), (1, "c"), *[(2, "same")] * 40],
    )
    result = assign_shards(docs, 5)
    assert collect_multiset(result, "doc_id", "text") == collect_multiset(docs)
    assert collect_multiset(result, "shard", "slot") == places(44, 5)
    assert collect_multiset(assign_shards(docs.repartition(4), 5)) == collect_multiset(
        result
    )


def test_shards_are_written_in_slot_order(spark, folder):
    sharded_df = assign_shards(
        documents(spark, [*EDGE_CASE_TEXTS, *map(str, range(500))]), 3
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        write_shards(sharded_df, folder)
    for shard in range(3):
        files = sorted(Path(folder, f"shard={shard}").glob("*.parquet"))
        written_texts = [
            text
            for file in files
            for text in pyarrow.parquet.read_table(file)["text"].to_pylist()
        ]
        assert len(files) > 1
        assert dict(enumerate(written_texts)) == collect_dict(
            sharded_df.filter(col("shard") == shard), "slot", "text"
        )


def test_job_computes_sizes_and_checksums_from_utf8_bytes(spark, folder):
    documents(spark, EDGE_CASE_TEXTS * 6).write.parquet(f"{folder}/documents.parquet")
    result = shard_assignments(spark, folder)
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS * 6]
    expected = {
        doc_id: (len(encoded) + 8, crc32(encoded), "rows", None)
        for doc_id, encoded in enumerate(encoded_texts)
    }
    assert (
        collect_dict(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert collect_multiset(result, "shard", "slot") == places(len(encoded_texts), 24)
