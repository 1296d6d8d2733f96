"""Test the trigram-indexed secret scan against a full regex scan. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support import collect_dict
from tillhouse.llm.queries import secret_spans
from tillhouse.llm.secret_scan import FORMAT_RULES, RULES, SecretRule, find_secrets
from tillhouse.llm.tables import read_table
from tillhouse.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    required_trigrams,
    search,
)

LENGTH_CHECKED_RULES = (
    RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]+", 0, 16),
)

FRAGMENTS = [
    *(
        "PassWord",
        "passwd",
        "secret",
        "TOKEN",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ": ",
        " = '",
        '":"',
        " ",
        "\n",
        "😀",
        "é",
        "İ",
        "0123abcd",
        "X" * 7,
        "made.up+val",
    ),
    *(
        "ghp_" + "x" * 36,
        "xoxb-" + "0" * 10,
        "sk_live_" + "x" * 16,
        "Bearer " + "x" * 32,
        "db://user:madeup@host",
    ),
    *("-----BEGIN MADE UP PRIVATE KEY-----", ".".join(["eyJ" + "x" * 8] * 3)),
]


def full_scan(
    text: str | None, rules=(*LENGTH_CHECKED_RULES, *FORMAT_RULES)
) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    weights = [1] * 10 + [3] * 12 + [0.2] * 7
    random_texts = [
        "".join(rng.choices(FRAGMENTS, weights, k=rng.randint(1, 40)))
        for _ in range(1500)
    ]
    segment_boundary_texts = [
        f"{'.' * offset}AKIA{'X' * 14}" for offset in range(1020, 1028)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *segment_boundary_texts,
        "token: secret: " + "x" * 12,
        "😀 0123456789abcdef" * 20_000,
    ]


def test_indexed_scan_matches_full_scan(each_session, texts):
    expected = dict(enumerate(map(full_scan, texts)))
    assert {kind for spans in expected.values() for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert (
        collect_dict(find_secrets(documents(each_session, texts)), "doc_id", "secrets")
        == expected
    )


def test_persisted_index_supports_new_rules(spark, texts, folder):
    docs = documents(spark, texts)
    rules = [SecretRule("later", r"made\.up\+(val|key)X*")]
    build_index(docs).write.parquet(folder)
    result = find_secrets(docs, rules, index=spark.read.parquet(folder))
    assert collect_dict(result, "doc_id", "secrets") == {
        doc_id: full_scan(text, rules) for doc_id, text in enumerate(texts)
    }


def test_candidates_contain_all_required_trigrams(spark):
    index = build_index(
        documents(spark, ["a TOKEN", "tok oke", "broken", "ken oke tok", "secret"])
    )
    candidates_df = search(
        index, [required_trigrams("token"), required_trigrams("token|secret")]
    )
    assert collect_dict(candidates_df, "block", "candidates") == {0: [0b01001, 0b11001]}


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "ab", "abc|.", "(abc)*", "ab[^c]d", r"\p{L}abc", "(?iu)secret"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert required_trigrams(pattern) == MATCH_ALL


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_every_regex_match_satisfies_its_trigram_query(data):
    def combine_patterns(subpatterns: st.SearchStrategy) -> st.SearchStrategy:
        return st.one_of(
            st.lists(subpatterns, min_size=2, max_size=4).map("".join),
            st.lists(subpatterns, min_size=2, max_size=3).map(
                lambda alternatives: f"({'|'.join(alternatives)})"
            ),
            st.tuples(
                subpatterns, st.sampled_from(["?", "*", "+", "{2}", "{4,5}"])
            ).map(lambda p: f"(?:{p[0]}){p[1]}"),
        )

    pattern = data.draw(
        st.recursive(
            st.sampled_from(["a", "Bc", "def", "[ab]", "[c-e]", "[^a]", ".", "é"]),
            combine_patterns,
        )
    )
    assert holds(
        required_trigrams(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcdefé")),
    )


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (None, -1, -1, 2**62)
        for text in ("AKIA" + "X" * 14, "nothing")
    ]
    result = find_secrets(make_df(spark, DOCUMENT_SCHEMA, rows)).collect()
    assert len(result) == len(rows)
    assert all(row.secrets == full_scan(row.text) for row in result)


def test_job_reports_secret_counts_spans_and_digests(spark, sample_dir):
    def format_spans(spans: list[tuple[str, int, int]]) -> str:
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = {}
    for doc_id, text in collect_dict(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ).items():
        base_spans = full_scan(text, LENGTH_CHECKED_RULES)
        counts = [
            sum(kind == rule.kind for kind, _, _ in base_spans)
            for rule in LENGTH_CHECKED_RULES
        ]
        expected[doc_id] = (
            *counts,
            sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(full_scan(text)),
        )
    result = secret_spans(spark, sample_dir)
    assert (
        collect_dict(
            result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
        )
        == expected
    )
