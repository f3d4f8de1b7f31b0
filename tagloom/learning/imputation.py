"""Predict each score from the other 27. All 28 linear regressions are fitted in a single pass over the profiles."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.feed_layout import MAX_SCORE, SCORE_COLUMNS
from tagloom.functions.quoting import sql_texts
from tagloom.learning.profiles import (
    NUM_SCORES,
    impute_means,
    is_held_out,
    map_profiles,
    score_means,
    sum_over_profiles,
)

# L2 regularization with roughly the weight of one extra customer, which keeps very small training sets solvable.
_RIDGE_PENALTY = 200.0**2


@dataclass(frozen=True)
class ImputationModel:
    """Column n of `weights` predicts score n from the centred profile plus an intercept; score n has weight 0."""

    mean: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, profiles: DataFrame) -> "ImputationModel":
        """Fit a ridge regression per score, excluding held-out customers and those missing that score."""
        train_df = profiles.filter(~is_held_out())
        mean = score_means(train_df)

        def compute_gram_matrices(batch: np.ndarray) -> np.ndarray:
            features = _design_matrix(batch, mean)
            rows_missing_score = (
                features[is_missing] for is_missing in np.isnan(batch).T
            )
            return features.T @ features - np.stack(
                [rows.T @ rows for rows in rows_missing_score]
            )

        penalty = np.diag([_RIDGE_PENALTY] * NUM_SCORES + [1.0])
        weights = np.zeros((NUM_SCORES + 1, NUM_SCORES))
        for target, gram in enumerate(
            sum_over_profiles(
                train_df, compute_gram_matrices, (NUM_SCORES, *penalty.shape)
            )
        ):
            is_predictor = np.arange(NUM_SCORES + 1) != target
            regularized_gram = (gram + penalty)[np.ix_(is_predictor, is_predictor)]
            weights[is_predictor, target] = np.linalg.solve(
                regularized_gram, gram[is_predictor, target]
            )
        return cls(mean, weights)

    def predict(self, profiles: DataFrame) -> DataFrame:
        """Return a `predicted` value for every missing score and, for evaluation, every `held_out` customer's score."""

        def predict_batch(batch: np.ndarray) -> np.ndarray:
            return np.clip(
                self.mean + _design_matrix(batch, self.mean) @ self.weights,
                0,
                MAX_SCORE,
            )

        return (
            profiles.withColumns(
                {"held_out": is_held_out(), "estimates": map_profiles(predict_batch)}
            )
            .selectExpr(
                "cust_uuid",
                "held_out",
                "estimates",
                "posexplode(profile) AS (place, observed)",
            )
            .filter("held_out OR observed IS NULL")
            .selectExpr(
                "cust_uuid",
                f"{sql_texts(SCORE_COLUMNS)}[place] AS score_name",
                "held_out",
                "observed",
                "estimates[place] AS predicted",
            )
        )


def held_out_rmse(predictions: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared error of each score over held-out customers with an observed value."""
    rmse_df = predictions.groupBy("score_name").agg(
        F.expr("sqrt(avg(pow(predicted - observed, 2)))")
    )
    return dict(sorted(rmse_df.take(NUM_SCORES)))


def _design_matrix(batch: np.ndarray, mean: np.ndarray) -> np.ndarray:
    return np.column_stack([impute_means(batch, mean) - mean, np.ones(len(batch))])
