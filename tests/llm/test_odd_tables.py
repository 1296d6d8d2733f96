"""Contract tests for all document operators: they accept edge-case input and preserve its rows and columns."""

import random
from collections import Counter

import duckdb
import pytest

from tests.builders import make_df
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    generate_repetitive_texts,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillhouse.jobs import read_job_sql
from tillhouse.llm import queries
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.jaccard_join import group_near_duplicates
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.quality_rules import apply_policy, evaluate_rules
from tillhouse.llm.secret_scan import find_secrets
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

JOBS_WITH_SQL = (
    queries.repeated_word_removal,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
)

OPERATORS = {
    "classifier": score_quality,
    "repeated_bytes": remove_repeated_bytes,
    "repeated_words": remove_repeated_words,
    "secrets": find_secrets,
    "near_duplicates": group_near_duplicates,
    "shards": lambda docs: assign_shards(docs, 4),
    "mix": lambda docs: mix_sources(docs, cyclic_weights(docs, (2, 1))),
    "contamination": lambda docs: flag_contamination(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
}


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 60)]
    return [
        (doc_id, text, source)
        for doc_id in (None, 1, 1)
        for text in texts
        for source in (None, "web")
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_duplicate_rows_and_conflicting_columns_pass_through(
    shuffling, odd_rows, name
):
    result = OPERATORS[name](
        with_conflicting_columns(make_df(shuffling, SOURCED_DOCUMENT_SCHEMA, odd_rows))
    )
    rows = result.collect()
    assert Counter(row[:3] for row in rows) == Counter(odd_rows)
    assert all(row.tags == {"k": 1} for row in rows)
    added_columns = [
        column
        for column, value in zip(result.columns[4:], rows[0][4:], strict=True)
        if value != "mine"
    ]
    assert (
        result.columns[4:]
        == [
            column
            for column in CONFLICTING_COLUMN_NAMES
            if column.lower() not in added_columns
        ]
        + added_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](make_df(spark, SOURCED_DOCUMENT_SCHEMA, [])).collect() == []


def test_quality_policy_returns_one_row_per_input_row(spark, odd_rows):
    docs = make_df(spark, SOURCED_DOCUMENT_SCHEMA, odd_rows)
    assert collect_multiset(
        apply_policy(evaluate_rules(with_conflicting_columns(docs))), "doc_id"
    ) == collect_multiset(docs, "doc_id")
    assert apply_policy(evaluate_rules(docs.limit(0))).collect() == []


@pytest.fixture(scope="module")
def repetitive_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("repetitive")
    documents(spark, generate_repetitive_texts(seed=7, unit=20)).toPandas().to_parquet(
        data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "repetitive_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_jobs_match_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    result = job(spark, data_dir)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.execute(read_job_sql(job))
        assert result.columns == [name for name, *_ in expected.description]
        assert collect_multiset(result) == Counter(expected.fetchall())
