"""A weakly supervised quality classifier that needs no labelled documents.

Heuristic labelling functions vote on every document. A label model estimates the accuracy of each function from
the votes, and its posterior labels are used to train a linear classifier on hashed features, which then scores
every document (Ratner et al., "Data Programming", 2016).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, size, when, xxhash64

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.frames import stash_columns, workspace
from tillhouse.llm.kernels import owners
from tillhouse.llm.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from tillhouse.llm.word_features import RATIO_FEATURES, WordFeatures
from tillhouse.storage.staging import stage

# Maximum number of training texts for the classifier, and the size of the hashed feature space.
SAMPLE_SIZE, DIMENSIONS = 8_000, 2_048

MAX_LABELLING_FUNCTIONS = 12
TRAINING_STEPS = 1_500
BATCH_SIZE = 64
LEARNING_RATE = 1.0
WEIGHT_DECAY = 1e-5


class LabellingFunction(NamedTuple):
    """Votes using two SQL conditions on ``n_words`` and the ``RATIO_FEATURES``, and abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return the vote for a row of text metrics."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# Intended for space-delimited languages. Each common type of low-quality text triggers several functions, and the
# label model learns from that overlap.
LABELLING_FUNCTIONS = (
    LabellingFunction("plain_words", "n_words >= 4 AND plain < 0.7", "plain >= 0.85"),
    LabellingFunction("symbols", "n_words >= 4 AND marked > 0.25", "marked <= 0.1"),
    LabellingFunction(
        "separators", "n_words >= 4 AND letterless > 0.25", "letterless <= 0.1"
    ),
    LabellingFunction(
        "shouting", "n_words >= 4 AND capitals > 0.4", "capitals <= 0.15"
    ),
    LabellingFunction(
        "exclamations", "n_words >= 4 AND exclaimed > 0.3", "exclaimed <= 0.1"
    ),
    LabellingFunction(
        "function_words", "n_words >= 20 AND short < 0.15", "short >= 0.25"
    ),
    LabellingFunction("stutter", "n_words >= 8 AND stutter > 0.3", "stutter <= 0.1"),
    LabellingFunction(
        "vocabulary",
        "distinct * n_words < least(n_words / 3, 2 * sqrt(n_words))",
        "distinct >= 0.5",
    ),
    LabellingFunction(
        "phrases", "n_words >= 8 AND distinct_pairs < 0.4", "distinct_pairs >= 0.7"
    ),
)


class QualityModel(NamedTuple):
    """A linear model: the log odds that a text is good are ``bias`` plus the mean feature weight per word."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
    num_features: int = DIMENSIONS,
) -> QualityModel:
    """Fit the label model on all rows that contain words, and the classifier on ``sample_size`` distinct texts.

    The texts with the smallest hashes are sampled, so the model does not depend on partitioning.
    If no row contains a word, there is no training data and the classifier accepts any text that has words.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS or num_features < 2:
        raise ValueError(
            f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers, and at least two dimensions"
        )
    texts = docs.select(
        xxhash64(text_or_empty()).alias("draw"),
        text_or_empty().cast("binary").alias("text"),
    )
    metrics_schema = ", ".join(
        [
            "draw bigint",
            "n_words bigint",
            *(f"{name} double" for name in RATIO_FEATURES),
        ]
    )
    votes = array(*(lf.vote() for lf in labelling_functions)).alias("votes")
    with workspace(docs.sparkSession):
        votes_df = stage(
            texts.mapInArrow(_compute_text_metrics, metrics_schema)
            .filter("n_words > 0")
            .select("draw", votes)
        )
        vote_counts = sorted(votes_df.groupBy("votes").count().collect())
        votes_by_hash = dict(votes_df.distinct().orderBy("draw").take(sample_size))

    def to_label_matrix(rows: Iterable[list[int]]) -> np.ndarray:
        return np.array(list(rows)).reshape(-1, len(labelling_functions))

    label_model = fit_label_model(
        to_label_matrix(row.votes for row in vote_counts),
        np.array([row["count"] for row in vote_counts]),
    )
    if not votes_by_hash:
        return QualityModel(np.zeros(num_features), 0.0, label_model)
    sample = (
        texts.filter(col("draw") <= max(votes_by_hash))
        .distinct()
        .mapInArrow(
            lambda batches: _vectorize(batches, num_features),
            "draw bigint, ids array<int>, values array<float>",
        )
        .filter(size("ids") > 0)
        .toArrow()
        .sort_by("draw")
    )
    labels = label_model.posterior(
        to_label_matrix(
            votes_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()
        )
    )
    return QualityModel(*_fit_scorer(sample, labels, num_features), label_model)


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, cutoff: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the text is good, and ``kept``, true if it is at least ``cutoff``.

    If no ``model`` is given, one is trained on ``docs``. Each row is scored on its full text, regardless of its id.
    Null texts and texts without words score 0. Empty input returns no rows. Other columns pass through unless
    their names clash with an added one. Scoring does not shuffle any text.
    """
    df, restore = stash_columns(docs, "text")
    weights, bias, _ = model or train_quality_model(df)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.empty(0)]
        for features in WordFeatures.in_batches(texts):
            word_weights = sum(weights[ids] for ids in features.hashed(len(weights)))
            scores.append(
                sigmoid(bias + features.mean(word_weights)) * (features.n_words > 0)
            )
        return pa.array(np.concatenate(scores))

    scored = df.withColumn("score", score(text_or_empty().cast("binary")))
    return restore(scored, quality_score=col("score"), kept=col("score") >= cutoff)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, cutoff: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` marks as ``kept``, leaving the columns unchanged."""
    df, restore = stash_columns(docs, "text")
    return restore(score_quality(df, model, cutoff).filter("kept"))


def _compute_text_metrics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for text_hashes, features in _iter_word_features(batches):
        yield pa.record_batch(
            {"draw": text_hashes, "n_words": features.n_words, **features.shares()}
        )


def _vectorize(
    batches: Iterable[pa.RecordBatch], num_features: int
) -> Iterator[pa.RecordBatch]:
    """Yield a sparse vector for each text: its hashed feature ids and their counts, normalized by word count."""
    for text_hashes, features in _iter_word_features(batches):
        flat_indices = np.concatenate(
            [
                features.owners * num_features + ids
                for ids in features.hashed(num_features)
            ]
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        row_indices, ids = np.divmod(flat_indices, num_features)
        offsets = np.searchsorted(row_indices, np.arange(len(text_hashes) + 1)).astype(
            np.int32
        )
        values = (counts / features.n_words[row_indices]).astype(np.float32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column)
            for column in (ids.astype(np.int32), values)
        ]
        yield pa.record_batch([text_hashes, *list_arrays], ["draw", "ids", "values"])


def _iter_word_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, WordFeatures]]:
    for batch in batches:
        offset = 0
        for features in WordFeatures.in_batches(batch["text"]):
            yield batch["draw"].slice(offset, len(features.n_words)), features
            offset += len(features.n_words)


def _fit_scorer(
    sample: pa.Table, labels: np.ndarray, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels with AdaGrad. The bias is trained as an extra weight."""
    ids, values = (sample[name].combine_chunks() for name in ("ids", "values"))
    offsets = ids.offsets.to_numpy()
    ids = ids.values.to_numpy()
    values = values.values.to_numpy()
    weights = np.zeros(num_features + 1)
    squared_grad_sums = np.full(num_features + 1, 1e-6)
    batches = np.array_split(np.arange(len(labels)), -(-len(labels) // BATCH_SIZE))
    for step in range(TRAINING_STEPS):
        rows = batches[step % len(batches)]
        batch_offsets = offsets[rows[0] : rows[-1] + 2]
        row_indices = owners(batch_offsets)
        batch_ids = ids[batch_offsets[0] : batch_offsets[-1]]
        batch_values = values[batch_offsets[0] : batch_offsets[-1]]
        errors = (
            sigmoid(
                weights[-1]
                + np.bincount(row_indices, weights[batch_ids] * batch_values)
            )
            - labels[rows]
        )
        gradient = np.append(
            np.bincount(batch_ids, errors[row_indices] * batch_values, num_features),
            errors.sum(),
        ) / len(rows)
        gradient += WEIGHT_DECAY * weights
        squared_grad_sums += gradient**2
        weights -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
    return weights[:-1], float(weights[-1])
