"""Test the label model against known accuracies and the quality scorer against held-out labels."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words
from tests.support import collect_dict
from tillhouse.llm.label_model import fit_label_model
from tillhouse.llm.quality_classifier import score_quality, train_quality_model
from tillhouse.llm.queries import quality_scores
from tillhouse.llm.tables import read_table


def keep_rate_by_quality(scored_df, labels_df) -> dict[int, float]:
    predictions_df = scored_df.join(labels_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    return dict(predictions_df.groupBy("quality").avg("kept").collect())


def test_label_model_recovers_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.55])
    accuracy_on_bad = np.array([0.8, 0.9, 0.75, 0.4, 0.5])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.015
    )
    assert np.mean((model.posterior(votes) > 0.5) == is_good.ravel()) > np.mean(
        (votes.sum(axis=1) >= 0) == is_good.ravel()
    )


def test_job_agrees_with_held_out_labels(spark, large_dir):
    keep_rates = keep_rate_by_quality(
        quality_scores(spark, large_dir), read_table(spark, large_dir, "labels")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_model_trained_on_small_sample_generalizes(spark, sample_dir, large_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = train_quality_model(docs, sample_size=400)
    assert np.array_equal(
        train_quality_model(docs.repartition(5), sample_size=400).weights, model.weights
    )
    scored_df = score_quality(read_table(spark, large_dir, "documents"), model)
    keep_rates = keep_rate_by_quality(scored_df, read_table(spark, large_dir, "labels"))
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_high_quality_corpus_is_almost_fully_retained(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    high_quality_df = read_table(spark, sample_dir, "documents").join(
        labels_df.filter("quality = 1"), "doc_id", "left_semi"
    )
    assert keep_rate_by_quality(score_quality(high_quality_df), labels_df)[1] > 0.99


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS * 2, "y" * 300_000, "so long " * 200_000], [None, " "]]
)
def test_score_is_positive_only_for_texts_with_words(spark, texts):
    scores = collect_dict(
        score_quality(documents(spark, texts)), "doc_id", "quality_score"
    )
    assert {doc_id: score > 0 for doc_id, score in scores.items()} == {
        i: bool(words(text)) for i, text in enumerate(texts)
    }
