"""Test byte- and word-level substring deduplication against a brute-force count of every window."""

import random
from collections import Counter
from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.corpora import documents, random_text, generate_repetitive_texts, words
from tests.support import collect_dict
from tillhouse.llm import repeats
from tillhouse.llm.anchors import winnow
from tillhouse.llm.kernels import mix_bits
from tillhouse.llm.queries import repeated_byte_removal
from tillhouse.llm.substring_dedup import compact_paths, remove_repeated_words
from tillhouse.llm.suffix_dedup import run_prefix_doubling, remove_repeated_bytes
from tillhouse.llm.tables import read_table


def removed_spans(
    sequences: Sequence[Sequence], window: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        tokens[pos : pos + window]
        for tokens in sequences
        for pos in range(len(tokens) - window + 1)
    )
    result = []
    for tokens in sequences:
        spans = []
        for pos in range(len(tokens) - window + 1):
            if counts[tokens[pos : pos + window]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + window,
                    )
                )
        result.append(spans)
    return result


def kept(tokens: Sequence, spans: list[tuple[int, int]]) -> list:
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    return [token for pos, token in enumerate(tokens) if pos not in removed_positions]


def assert_bytes_removed(
    session, texts: list[str | None], length: int, **options: int
) -> None:
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (spans, bytes(kept(encoded, spans)))
        for encoded, spans in zip(
            encoded_texts, removed_spans(encoded_texts, length), strict=True
        )
    ]
    result = remove_repeated_bytes(documents(session, texts), length, **options)
    assert collect_dict(result, "doc_id", "removed_spans", "kept_bytes") == dict(
        enumerate(expected)
    )


def assert_words_removed(
    session, texts: list[str | None], window: int, **options: int
) -> None:
    tokenized = [tuple(words(text)) for text in texts]
    tokens_with_spans = zip(tokenized, removed_spans(tokenized, window), strict=True)
    expected = [
        (len(tokens), spans, " ".join(kept(tokens, spans)))
        for tokens, spans in tokens_with_spans
    ]
    result = remove_repeated_words(documents(session, texts), window, **options)
    assert collect_dict(
        result, "doc_id", "n_words", "removed_spans", "kept_text"
    ) == dict(enumerate(expected))


@pytest.mark.parametrize("length", [24, 200])
def test_byte_dedup_matches_brute_force(spark, length):
    assert_bytes_removed(
        spark,
        generate_repetitive_texts(length, unit=length // 5),
        length,
        block_bytes=20_000,
    )


@pytest.mark.parametrize("window", [2, 35])
def test_word_dedup_matches_brute_force(spark, window):
    assert_words_removed(
        spark,
        generate_repetitive_texts(window, unit=window),
        window,
        block_bytes=20_000,
    )


@pytest.mark.parametrize(
    ("assert_removed", "window"),
    [(assert_bytes_removed, 200), (assert_words_removed, 35)],
)
def test_removes_repeats_when_blocks_cross_batch_boundaries(
    straddling, assert_removed, window
):
    rng = random.Random(4)
    passages = [random_text(rng, 60) for _ in range(60)]
    texts = [
        f"{random_text(rng, rng.randrange(9))} {passage} {random_text(rng, rng.randrange(9))}"
        for passage in passages * 2
    ]
    assert_removed(straddling, texts, window)


def test_byte_threshold_is_exact_and_matches_do_not_span_documents(spark):
    letters = "".join(random.Random(1).choices("abcdefgh", k=2000))
    at_threshold = letters[:200]
    below_threshold = letters[300:499]
    split_text = letters[600:900]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}",
        f"4{below_threshold}5",
        f"6{below_threshold}7",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    result = remove_repeated_bytes(documents(spark, [*texts, "y" * 200, "z" * 201]))
    assert collect_dict(
        result.filter("size(removed_spans) > 0"), "doc_id", "kept_bytes"
    ) == {0: b"12", 1: b"3", 8: b""}


def test_removes_skewed_passage_via_large_data_code_paths(shuffling, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_PIECES_PER_TASK", 20)
    rng = random.Random(2)
    passage = random_text(rng, 70)
    texts = [
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}" for _ in range(200)
    ] + [random_text(rng, 60)] * 100
    assert_bytes_removed(shuffling, texts, 200)
    assert_words_removed(shuffling, texts, 35)


def test_prefix_doubling_groups_suffixes_that_match_up_to_their_depth(spark):
    names_by_text = {1: [5, 6, 7, 8], 2: [5, 6, 7, 8], 3: [5, 6, 7, 9], 4: [5, 9, 7, 8]}
    rows = [
        (text_id, i, 10 * i, 4 - i, i, 1, name)
        for text_id, names in names_by_text.items()
        for i, name in enumerate(names)
    ]
    anchors = make_df(
        spark,
        "text_id bigint, number int, place int, depth int, first int, count int, name bigint",
        rows,
    )
    ranked = sorted(
        run_prefix_doubling(anchors).filter("first < 3").collect(),
        key=lambda row: (row.group, row.text_id),
    )
    groups = [
        [(row.text_id, row.first) for row in group]
        for _, group in groupby(ranked, lambda row: row.group)
    ]
    assert sorted(groups) == [
        [(1, 0), (2, 0)],
        [(1, 1), (2, 1), (3, 1)],
        [(1, 2), (2, 2), (4, 2)],
    ]


def test_path_compaction_stops_at_branches(spark):
    walks = {1: [10, 11, 12, 13, 14], 2: [10, 11, 12, 20, 21], 3: [30, 13, 14]}
    rows = [
        (text_id, i, 5 * i, edge)
        for text_id, edges in walks.items()
        for i, edge in enumerate(edges)
    ]
    paths = compact_paths(
        make_df(spark, "text_id bigint, number int, place int, edge bigint", rows)
    )
    assert collect_dict(paths, "edge", "path", "hops") == {
        11: (10, 1),
        12: (10, 2),
        14: (13, 1),
        21: (20, 1),
    }


@pytest.mark.parametrize(("length", "width"), [(0, 3), (2, 3), (50, 1), (40_000, 11)])
def test_winnowing_selects_leftmost_minimum_hash_per_window(length, width):
    ngrams = np.random.default_rng(3).integers(0, 9, length, dtype=np.uint64)
    hashes = mix_bits(ngrams.copy()).astype(np.uint32)
    expected = {}
    for start in range(length - width + 1):
        expected.setdefault(start + hashes[start : start + width].argmin(), start)
    assert dict(zip(*winnow(ngrams, width), strict=True)) == expected


def test_job_reports_counts_and_digests_of_deduplicated_documents(spark, sample_dir):
    texts = collect_dict(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    encoded_texts = [text.encode() for text in texts.values()]
    expected = {}
    for doc_id, encoded, spans in zip(
        texts, encoded_texts, removed_spans(encoded_texts, 200), strict=True
    ):
        kept_bytes = bytes(kept(encoded, spans))
        expected[doc_id] = (
            len(encoded),
            len(encoded) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    result = repeated_byte_removal(spark, sample_dir)
    assert (
        collect_dict(result, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
