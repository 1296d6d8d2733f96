"""Tests for the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.builders import make_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    words,
)
from tests.support import collect_multiset, collect_dict
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import (
    choose_boundary,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)


def reference_shingle_sets(texts: list[str | None], length: int) -> list[set]:
    token_lists = [words((text or "").encode().lower().decode()) for text in texts]
    return [
        {tuple(tokens[i : i + length]) for i in range(max(1, len(tokens) - length + 1))}
        - {()}
        for tokens in token_lists
    ]


def brute_force_similar_pairs(
    shingle_sets: list[set], threshold: str
) -> dict[tuple[int, int], float]:
    return {
        (a, b): overlap / len(set_a | set_b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(set_a & set_b))
        and overlap >= Fraction(threshold) * (len(set_a) + len(set_b) - overlap)
    }


def brute_force_components(
    texts: list[str | None], length: int, threshold: str
) -> dict[int, tuple[int, int]]:
    shingle_sets, labels = reference_shingle_sets(texts, length), list(
        range(len(texts))
    )
    for a, b in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return {
        doc_id: (len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    }


@pytest.fixture(scope="module")
def similar_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "one\ttwo",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
    ]
    for length in (5, 9, 14, 25, 40, 70, 130, 300, 3000):
        original = mutated = random_text(rng, length)
        for _ in range(8):
            mutated = replace_random_words(rng, mutated, max(1, length // 70))
            truncated = " ".join(
                words(original)[: rng.randint(length * 3 // 4, length)]
            )
            texts += [
                mutated,
                truncated,
                replace_random_words(rng, original, rng.randint(0, 1 + length // 35)),
            ]
    texts += [random_text(rng, rng.randint(4, 30), vocabulary=1) for _ in range(80)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("length", "threshold"), [(4, "0.85"), (1, "0.4"), (3, "1")])
def test_components_match_brute_force(spark, similar_texts, length, threshold):
    result = group_near_duplicates(
        documents(spark, similar_texts), length, float(threshold), block_bytes=30_000
    )
    assert collect_dict(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(similar_texts, length, threshold)


def test_finds_all_pairs_when_blocks_span_arrow_batches(straddling):
    rng = random.Random(4)
    originals = [random_text(rng, 100) for _ in range(60)]
    texts = [*originals, *(replace_random_words(rng, text, 1) for text in originals)]
    result = group_near_duplicates(documents(straddling, texts))
    assert collect_dict(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(texts, 5, "0.8")


@pytest.mark.parametrize("boundary", [1, 20, 512])
def test_result_is_independent_of_size_boundary(
    spark, similar_texts, monkeypatch, boundary
):
    monkeypatch.setattr(jaccard_join, "choose_boundary", lambda *_: boundary)
    result = group_near_duplicates(documents(spark, similar_texts))
    assert collect_dict(
        result, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(similar_texts, 5, "0.8")


def test_sets_are_small_when_subsets_cost_less_than_posting_lists(spark):
    def compute_boundary(*set_stats: tuple[int, float]) -> int:
        rows = [(size, list(range(size)), list_cost) for size, list_cost in set_stats]
        stats_df = make_df(
            spark, "size bigint, shared array<bigint>, list_cost double", rows
        )
        return choose_boundary(stats_df, Fraction(4, 5))

    assert compute_boundary((10, 5000.0), (40, 5000.0), (3000, 5000.0)) == 64
    assert compute_boundary((10, 6.0), (3000, 1200.0)) == 1
    assert (
        compute_boundary(*[(40, 9 * 500.0)] * 500) == 1
    ), "copies are on each other's lists either way"


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 3))
        for prefix, size in zip("aabb", (17, 20, 16, 19))
    ]
    result = group_near_duplicates(documents(spark, texts), 4, 0.85)
    assert collect_dict(result, "doc_id", "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_returns_all_similar_pairs_of_distinct_texts(spark, similar_texts):
    first_occurrence_ids = {similar_texts.index(text) for text in similar_texts}
    similar_pairs = brute_force_similar_pairs(
        reference_shingle_sets(similar_texts, 5), "0.8"
    )
    expected = {
        (*pair, similarity): 1
        for pair, similarity in similar_pairs.items()
        if set(pair) <= first_occurrence_ids
    }
    assert (
        collect_multiset(find_similar_pairs(documents(spark, similar_texts)))
        == expected
    )


@pytest.mark.parametrize(
    ("words_in_copies", "meetings_per_text"), [(200, 3), (165, 20)]
)
def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    shuffling, monkeypatch, words_in_copies, meetings_per_text
):
    # A truncated text has no unique shingles, so it looks the most representative but matches few of the others.
    rng = random.Random(2)
    prefix = random_text(rng, 160)
    suffix = random_text(rng, 40)
    duplicate_text = " ".join(words(f"{prefix} {suffix}")[:words_in_copies])
    texts = [f"{replace_random_words(rng, prefix, 2)} {suffix}" for _ in range(600)] + [
        duplicate_text
    ] * 300
    candidate_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("text_id", "other.text_id").distinct().count()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    assert collect_multiset(
        group_near_duplicates(documents(shuffling, texts)).filter("doc_id < 600"),
        "component_id",
    ) == {(0,): 600}
    assert sum(candidate_counts) < meetings_per_text * len(texts)


def test_keeps_one_row_per_group_despite_null_or_duplicate_ids(spark):
    rng = random.Random(3)
    first, second, third, fourth = (random_text(rng, 100) for _ in range(4))
    expected_rows = [
        (1, first),
        (1, second),
        (None, third),
        (2, fourth),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (1, first),
        (5, replace_random_words(rng, first, 1)),
        (None, first),
        (None, third),
        (7, fourth.replace(" ", "\n")),
    ]
    assert collect_multiset(
        drop_near_duplicates(
            make_df(spark, DOCUMENT_SCHEMA, duplicate_rows + expected_rows)
        )
    ) == dict.fromkeys(expected_rows, 1)
