"""Tests for spaced-seed decontamination against a brute-force window comparison. All benchmark items are synthetic."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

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
from tillhouse.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    flag_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(
    text: str | None, items: list[tuple[int, str | None]]
) -> tuple[bool, list[int], int]:
    def hash_tokens(value: str | None) -> np.ndarray:
        return np.array(
            [hash(token) for token in re.findall(r"[^\W_]+", (value or "").lower())]
        )

    doc_tokens, matches = hash_tokens(text), set()
    for item_id, item_tokens in (
        (item_id, hash_tokens(item)) for item_id, item in items
    ):
        width = min(13, len(item_tokens))
        if 1 <= width <= len(doc_tokens):
            distances = (
                sliding_window_view(doc_tokens, width)[:, None]
                != sliding_window_view(item_tokens, width)
            ).sum(axis=2)
            matches |= {
                (item_id, start)
                for start in np.flatnonzero(distances.min(axis=1) <= 2 * (width == 13))
            }
    return (
        bool(matches),
        sorted({item_id for item_id, _ in matches}),
        len({start for _, start in matches}),
    )


@pytest.mark.parametrize(
    ("session", "seeds_per_scan"), [("spark", 10**6), ("shuffling", 150)]
)
def test_overlapping_windows_match_brute_force(request, session, seeds_per_scan):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    passages = [random_text(rng, length) for length in (5, 8, 12, 13, 14, 30, 60)] + [
        random_text(rng, 20, vocabulary=1)
    ]
    items = list(enumerate([*passages, passages[5], None, ""]))
    texts = [
        *EDGE_CASE_TEXTS,
        *passages,
        passages[5].upper().replace(" ", ", "),
        random_text(rng, 200, vocabulary=1),
    ]
    for passage in passages * 12:
        edited_passage = replace_random_words(
            rng, passage, rng.randint(0, len(words(passage)) // 3)
        )
        texts.append(
            f"{random_text(rng, rng.choice([0, 3, *range(495, 515)]))} {edited_passage} {random_text(rng, 2)}"
        )
    texts.append(f"{random_text(rng, 30_000)} {passages[6]}")
    result = flag_contamination(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, items * 2),
        seeds_per_scan=seeds_per_scan,
    )
    expected = {
        doc_id: brute_force_overlaps(text, items) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_dict(result, "doc_id", "contaminated", "item_ids", "n_windows")
        == expected
    )


def test_matches_with_any_two_substitutions_but_not_three(spark):
    item = [f"w{i}" for i in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in substitutions
    ]
    result = flag_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item))])
    )
    assert collect_dict(result, "doc_id", "contaminated") == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


def test_items_shorter_than_masks_require_exact_match(shuffling):
    rng = random.Random(5)
    items = [
        (length, " ".join(f"item{length}word{i}" for i in range(length)))
        for length in range(1, 9)
    ]
    texts = []
    for _, item in items:
        texts += [
            item.upper(),
            f"{item}, {item}",
            replace_random_words(rng, item, 1),
            f"{item}s",
        ]
        texts += [
            f"{random_text(rng, offset)} {item} {random_text(rng, 20)}"
            for offset in (2, 509, 512, 520)
        ]
    docs = documents(shuffling, texts)
    benchmark = make_df(shuffling, BENCHMARK_SCHEMA, items)
    expected = {
        doc_id: brute_force_overlaps(text, items) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_dict(
            flag_contamination(docs, benchmark),
            "doc_id",
            "contaminated",
            "item_ids",
            "n_windows",
        )
        == expected
    )
    assert collect_multiset(drop_contaminated(docs, benchmark)) == {
        row: 1 for row in enumerate(texts) if not expected[row[0]][0]
    }


def test_matches_items_in_languages_without_word_spacing(spark):
    items = [
        "世界上最高的山峰叫什么名字它位于哪个国家",
        "日本の首都は",
        "いちばんはやいサーバー",
        "เมืองหลวงของไทยคืออะไร",
    ]
    texts = [
        f"请问{items[0]}呢",
        f"さて{items[1]}どこ",
        f"これが{items[2]}2です",
        f"ถามว่า{items[3]}ครับ",
    ]
    texts += [texts[0].replace("山峰", "建筑"), "日本の首相は"]
    result = flag_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    assert collect_dict(result, "doc_id", "item_ids") == {
        0: [0],
        1: [1],
        2: [2],
        3: [3],
        4: [0],
        5: [],
    }


def test_very_short_items_match_only_entire_documents(spark):
    docs = documents(
        spark, ["YES", "yes and no", "they said yes", "So what is 2+2, then?"]
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(1, "Yes."), (2, "What is 2 + 2?")])
    assert collect_dict(flag_contamination(docs, benchmark), "doc_id", "item_ids") == {
        0: [1],
        1: [],
        2: [],
        3: [2],
    }
    no_min_length_df = flag_contamination(docs, benchmark, SeedScheme(telling_bytes=0))
    assert collect_dict(no_min_length_df, "doc_id", "item_ids") == {
        0: [1],
        1: [1],
        2: [1],
        3: [2],
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("111111",))


@pytest.mark.parametrize("broadcast_digests", [0, 9])
def test_drops_rows_by_text_despite_null_or_duplicate_ids(
    shuffling, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(
        "tillhouse.llm.decontamination.BROADCAST_DIGESTS", broadcast_digests
    )
    passage = random_text(random.Random(2), 20)
    docs = make_df(
        shuffling,
        DOCUMENT_SCHEMA,
        [(1, passage), (1, "clean"), (None, passage), (None, "clean"), (None, "clean")],
    )
    benchmark = make_df(shuffling, BENCHMARK_SCHEMA, [(None, passage)])
    assert collect_multiset(drop_contaminated(docs, benchmark)) == {
        (1, "clean"): 1,
        (None, "clean"): 2,
    }
    assert collect_multiset(
        drop_contaminated(docs, benchmark.limit(0))
    ) == collect_multiset(docs)


def test_drops_documents_containing_passage_shared_by_all_items(spark):
    rng = random.Random(3)
    preamble = random_text(rng, 20)
    clean_texts = [random_text(rng, 30) for _ in range(200)]
    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(item_id, f"{preamble} question{item_id}") for item_id in range(300)],
    )
    docs = documents(
        spark, [*clean_texts, *(f"{preamble} {text}" for text in clean_texts[:100])]
    )
    assert collect_multiset(drop_contaminated(docs, benchmark)) == collect_multiset(
        documents(spark, clean_texts)
    )


def test_finds_all_seeds_despite_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.decontamination._BUCKET_BITS", 1)
    rng = random.Random(4)
    texts = [random_text(rng, 15) for _ in range(40)]
    items = list(enumerate(texts[:20]))
    result = flag_contamination(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = {
        doc_id: brute_force_overlaps(text, items) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_dict(result, "doc_id", "contaminated", "item_ids", "n_windows")
        == expected
    )
