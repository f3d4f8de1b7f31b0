"""Logistic regression on an array column, fitted with MLlib and applied as a native column expression."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROC_BINS = 2000


@dataclass(frozen=True)
class LogisticModel:
    """Feature weights and an intercept. Null features are imputed with their training means."""

    means: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, features_col: str, num_features: int, label_col: str
    ) -> "LogisticModel":
        """Fit a boolean label on arrays of length `num_features`. The model is constant if either class is absent."""
        mean_exprs = (
            f"coalesce(avg({features_col}[{i}]), 0D)" for i in range(num_features)
        )
        total, positives, *means = df.selectExpr(
            "count(*)", f"count_if({label_col})", *mean_exprs
        ).first()
        if positives in (0, total):
            return cls(
                np.array(means),
                np.zeros(num_features),
                math.log((positives + 1) / (total - positives + 1)),
            )
        features = array_to_vector(
            F.expr(f"array({', '.join(_impute_means_sql(features_col, means))})")
        )
        train_df = df.select(
            features.alias("features"), F.col(label_col).cast("double").alias("label")
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        return cls(np.array(means), model.coefficients.toArray(), model.intercept)

    def probability(self, features_col: str) -> Column:
        """Return the predicted probability of the positive class."""
        terms = zip(
            self.weights, _impute_means_sql(features_col, self.means), strict=True
        )
        logit = " + ".join(
            [
                f"{float(self.intercept)}D",
                *(f"{weight}D * {value}" for weight, value in terms),
            ]
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")


def _impute_means_sql(features_col: str, means: np.ndarray | list[float]) -> list[str]:
    return [f"coalesce({features_col}[{i}], {mean}D)" for i, mean in enumerate(means)]


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> float | None:
    """Return the ROC AUC, or None if either class is absent. Rows with a null label are ignored.

    The AUC is computed from a fine-grained histogram of the probabilities to avoid sorting the rows.
    """
    bins = df.groupBy(F.floor(F.col(probability_col) * _ROC_BINS))
    histogram = sorted(
        bins.agg(F.count_if(label_col), F.count_if(~F.col(label_col))).collect()
    )
    _, positives, negatives = np.array(histogram, dtype=float).reshape(-1, 3).T
    if not positives.any() or not negatives.any():
        return None
    return float(
        positives
        @ (negatives.cumsum() - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
