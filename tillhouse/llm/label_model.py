"""Estimate the accuracy of heuristic labelling functions from the agreement between their votes alone.

This is the Dawid-Skene model (1979), fitted by expectation-maximization (EM). It needs only the document count
for each combination of votes, so its size depends on the number of labelling functions, not on the corpus size.
"""

from typing import NamedTuple

import numpy as np

GOOD, BAD, ABSTAIN = 1, -1, 0

# The priors assume that a labelling function accepts nearly all good documents and rejects half of the bad ones, and
# that most documents are good. PRIOR_DOCUMENTS is their weight as a pseudo-count. They break the symmetry between
# the two classes and prevent a single-class corpus from being split in two.
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.5
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 20

MAX_STEPS, TOLERANCE = 500, 1e-9


class LabelModel(NamedTuple):
    """The fraction of good documents, and each labelling function's accuracy on good and on bad documents."""

    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of ``votes``. Abstentions are ignored."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.on_good / (1 - self.on_bad))
            + (votes == BAD) @ np.log((1 - self.on_good) / self.on_bad)
        )
        return sigmoid(log_odds)


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit the maximum a posteriori model, given the number of documents that received each row of ``votes``."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * PRIOR_DOCUMENTS) / (trials + PRIOR_DOCUMENTS)

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        return LabelModel(
            float(
                estimate_rate(
                    good_counts.sum(),
                    good_counts.sum() + bad_counts.sum(),
                    PRIOR_GOOD_SHARE,
                )
            ),
            estimate_rate(
                good_counts @ (votes == GOOD),
                good_counts @ (votes != ABSTAIN),
                PRIOR_ON_GOOD,
            ),
            estimate_rate(
                bad_counts @ (votes == BAD),
                bad_counts @ (votes != ABSTAIN),
                PRIOR_ON_BAD,
            ),
        )

    posteriors = np.zeros(len(votes))
    model = m_step(posteriors, posteriors)
    for _ in range(MAX_STEPS):
        prev_posteriors = posteriors
        posteriors = model.posterior(votes)
        model = m_step(doc_counts * posteriors, doc_counts * (1 - posteriors))
        if np.abs(posteriors - prev_posteriors).max(initial=0) < TOLERANCE:
            break
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without risk of overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
