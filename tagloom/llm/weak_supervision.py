"""Train a classifier from the votes of noisy labeling functions, without labeled data (Ratner et al., 2016).

Expectation-maximization estimates each labeler's accuracy from their agreement (Dawid and Skene, 1979). This gives
every candidate a probabilistic label, on which a logistic regression is trained. Both steps need only the count of
each combination of votes and features, so Spark aggregates all candidates and the models are fit on the counts, whose
size is bounded by the labelers and features rather than by data volume.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each labeler has a prior of 8 correct votes in 10. Its accuracy is clipped to stay above chance and below 1.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_RELIABILITY_RANGE = (0.55, 0.99)
_L2_PENALTY = 0.1
_CONVERGENCE_TOLERANCE = 1e-7


@dataclass(frozen=True)
class WeakClassifier:
    """A fitted classifier: the estimated accuracy of each labeler and the weight of each SQL expression."""

    reliabilities: Mapping[str, float]
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return a candidate's positive-class probability. Requires the columns used in training."""
        logit_sql = " + ".join(
            f"{weight!r}D * CAST({term} AS int)"
            for term, weight in self.weights.items()
        )
        return F.expr(f"1 / (1 + exp(-({logit_sql})))")


def train_from_votes(
    candidates_df: DataFrame, labelers: Sequence[str], features: Sequence[str]
) -> WeakClassifier:
    """Fit a classifier on all candidates with at least one vote.

    `labelers` are columns containing 1, -1 or 0 (abstain); `features` are SQL expressions.
    """
    terms = [*labelers, *features]
    columns = [
        F.expr(f"CAST({term} AS int) AS term_{i}") for i, term in enumerate(terms)
    ]
    voted_df = candidates_df.filter(
        " OR ".join(f"{labeler} != 0" for labeler in labelers)
    )
    count_table = np.array(
        sorted(voted_df.groupBy(*columns).count().collect()), float
    ).reshape(-1, len(terms) + 1)
    inputs = count_table[:, :-1]
    counts = count_table[:, -1]
    reliabilities, labels = estimate_reliabilities(inputs[:, : len(labelers)], counts)
    weights = fit_logistic(inputs, labels, counts)
    return WeakClassifier(
        dict(zip(labelers, reliabilities.tolist(), strict=True)),
        dict(zip(terms, weights.tolist(), strict=True)),
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each row's positive-class probability from votes weighted by `counts`."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    while True:
        labels = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        correct_votes = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        updated = np.clip(
            (correct_votes + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES),
            *_RELIABILITY_RANGE,
        )
        if np.abs(updated - reliabilities).max() < _CONVERGENCE_TOLERANCE:
            return updated, labels
        reliabilities = updated


def fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps and return its weights.

    `labels` are soft labels between 0 and 1; `counts` are sample weights.
    """

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1])
    while True:
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = (
            inputs.T * (counts * probs * (1 - probs))
        ) @ inputs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() >= _CONVERGENCE_TOLERANCE and loss(
            weights - step
        ) >= loss(weights):
            step /= 2
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return weights
        weights = weights - step


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
