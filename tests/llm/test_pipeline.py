"""Tests for the corpus pipeline stages, using sample documents with injected test cases."""

from collections import Counter
from shutil import copyfile

import pytest

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, words
from tests.support import collect_multiset
from tillhouse.llm.tables import read_table
from tillhouse.storage.staging import stage

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
ORIGINAL, COPY, NEAR_COPY, JUNK, LEAK = range(-5, 0)


@pytest.fixture(scope="module")
def stage_results(spark, sample_dir) -> list:
    sample_df = read_table(spark, sample_dir, "documents")
    high_quality_df = sample_df.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    ).filter("n_chars > 2000")
    # Reversing the word order preserves a text's quality without duplicating any sample. The junk text is synthetic.
    base_text, leak_prefix = (
        " ".join(words(row.text)[::-1])
        for row in high_quality_df.orderBy("doc_id").take(2)
    )
    benchmark_text = (
        read_table(spark, sample_dir, "benchmark").orderBy("item_id").first().text
    )
    texts = {
        ORIGINAL: base_text,
        COPY: base_text,
        NEAR_COPY: f"{base_text} and so on",
        JUNK: "BUY!! " * 200,
        LEAK: f"{leak_prefix} {benchmark_text}",
    }
    injected_df = make_df(
        spark,
        SOURCED_DOCUMENT_SCHEMA,
        [(doc_id, text, "planted") for doc_id, text in texts.items()],
    )
    results = [sample_df.unionByName(injected_df, allowMissingColumns=True)]
    for _, apply in corpus_pipeline.STAGES:
        results.append(stage(apply(spark, results[-1], sample_dir)))
    return results


def test_each_filter_drops_its_injected_cases_and_keeps_most_documents(stage_results):
    ids_by_stage = [
        {row.doc_id for row in docs.select("doc_id").collect()}
        for docs in stage_results[:4]
    ]
    for before, after, expected_dropped in zip(
        ids_by_stage, ids_by_stage[1:], [{JUNK}, {COPY, NEAR_COPY}, {LEAK}]
    ):
        assert {doc_id for doc_id in before - after if doc_id < 0} == expected_dropped
        assert after <= before and len(after) > 0.75 * len(before)


def test_stages_preserve_schema_and_values(stage_results):
    input_df, *stage_dfs, _ = stage_results
    assert all(
        docs.dtypes == input_df.dtypes
        and set(collect_multiset(docs)) <= set(collect_multiset(input_df))
        for docs in stage_dfs
    )


def test_mixing_upsamples_documents_and_every_copy_gets_a_slot(stage_results):
    clean_df, mixed_df, sharded_df = stage_results[-3:]
    copy_counts = collect_multiset(mixed_df, "doc_id")
    assert (
        copy_counts[ORIGINAL,] == max(copy_counts.values()) == 3
        and len(copy_counts) < clean_df.count()
    )
    assert collect_multiset(sharded_df, *mixed_df.columns) == collect_multiset(mixed_df)
    assert collect_multiset(sharded_df, "shard", "slot") == Counter(
        (n % 24, n // 24) for n in range(copy_counts.total())
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES[:-1])
def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, sample_dir, name, apply
):
    rows = [
        (doc_id, text, None)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "It is a fine day for a walk."]
    ]
    docs = with_conflicting_columns(make_df(spark, SOURCED_DOCUMENT_SCHEMA, rows))
    result = apply(spark, docs, sample_dir)
    output_rows = result.collect()
    assert result.columns == docs.columns
    assert output_rows and all(
        row[:3] in rows and set(row[4:]) == {"mine"} for row in output_rows
    )


def test_empty_input_produces_no_shards(spark, sample_dir, tmp_path):
    documents = read_table(spark, sample_dir, "documents")
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    copyfile(f"{sample_dir}/benchmark.parquet", tmp_path / "benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*documents.columns, "shard", "slot"] and result.isEmpty()
