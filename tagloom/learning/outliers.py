"""Detect outlier score combinations by their Mahalanobis distance from the mean profile."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.learning.profiles import (
    NUM_SCORES,
    impute_means,
    map_profiles,
    score_means,
    sum_over_profiles,
)

# The 99.9th percentile of the squared distance for 28 normally distributed scores (chi-squared distribution).
OUTLIER_DISTANCE_THRESHOLD = 56.89

# Eigenvalues below this fraction of the largest are rounding error and are treated as zero variance.
_VARIANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class OutlierModel:
    """The mean and population covariance of the profiles after mean imputation."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, profiles: DataFrame) -> "OutlierModel":
        """Fit on all customers, weighted equally."""
        mean = score_means(profiles)

        def compute_gram_matrix(batch: np.ndarray) -> np.ndarray:
            centred = np.column_stack(
                [impute_means(batch, mean) - mean, np.ones(len(batch))]
            )
            return centred.T @ centred

        gram = sum_over_profiles(
            profiles, compute_gram_matrix, (NUM_SCORES + 1, NUM_SCORES + 1)
        )
        return cls(
            mean, gram[:NUM_SCORES, :NUM_SCORES] / max(gram[NUM_SCORES, NUM_SCORES], 1)
        )

    def check(
        self, profiles: DataFrame, threshold: float = OUTLIER_DISTANCE_THRESHOLD
    ) -> DataFrame:
        """Return each customer's `squared_distance` and an `outlier` flag for values above `threshold`."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        has_variance = eigenvalues > _VARIANCE_EPSILON * max(eigenvalues.max(), 1e-6)
        whitening = eigenvectors[:, has_variance] / np.sqrt(eigenvalues[has_variance])

        def compute_distances(batch: np.ndarray) -> np.ndarray:
            return (
                ((impute_means(batch, self.mean) - self.mean) @ whitening) ** 2
            ).sum(axis=1, keepdims=True)

        distances = profiles.select(
            "cust_uuid", map_profiles(compute_distances)[0].alias("squared_distance")
        )
        return distances.withColumn("outlier", F.col("squared_distance") > threshold)
