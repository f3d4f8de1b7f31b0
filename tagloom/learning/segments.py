"""Segment customers by k-means clustering of their profiles.

Initialization uses k-means|| (Bahmani et al., 2012): a few passes sample candidates from all customers, weighted by
squared distance from the existing candidates, so even a tiny, distant cluster is found. Sampling uses hashes of the IDs.
MLlib samples per partition, so its clusters and their numbering would change whenever the partitioning does.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.matrices import to_matrix
from tagloom.learning.profiles import (
    NUM_SCORES,
    impute_means,
    map_profiles,
    score_means,
    sum_over_profiles,
)

_SAMPLING_PASSES = 4
_SAMPLES_PER_SEGMENT = 16
_INIT_ATTEMPTS = 20

# The fit has converged when at most this fraction of customers would be reassigned to another segment.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class SegmentModel:
    """Assigns customers to the nearest of `centres`; `means` holds the mean profile of each resulting segment."""

    score_means: np.ndarray
    centres: np.ndarray
    means: np.ndarray

    @classmethod
    def fit(cls, profiles: DataFrame, k: int = 8, seed: int = 0) -> "SegmentModel":
        """Fit up to `k` segments; fewer if there are fewer distinct profiles."""
        fill = score_means(profiles)
        candidates = _sample_candidates(profiles, fill, _SAMPLES_PER_SEGMENT * k, seed)
        stats = sum_over_profiles(
            profiles,
            partial(_cluster_stats, fill, None, candidates),
            (len(candidates), NUM_SCORES + 2),
        )
        stats = stats[stats[:, NUM_SCORES] > 0]
        if not len(stats):
            return cls(fill, fill[None, :], fill[None, :])
        # Average the customers nearest to each candidate. Rounding removes noise caused by summation order.
        points = (stats[:, :NUM_SCORES] / stats[:, [NUM_SCORES]]).round(6)
        weights = stats[:, NUM_SCORES]
        previous = None
        centres = _init_centroids(points, weights, k, np.random.default_rng(seed))
        while True:
            totals = sum_over_profiles(
                profiles,
                partial(_cluster_stats, fill, previous, centres),
                (len(centres), NUM_SCORES + 2),
            )
            sums = totals[:, :NUM_SCORES]
            sizes = totals[:, NUM_SCORES]
            reassigned = totals[:, NUM_SCORES + 1]
            if (
                previous is not None
                and reassigned.sum() <= _CONVERGENCE_TOLERANCE * sizes.sum()
            ):
                return cls(fill, previous, centres)
            previous = centres
            centres = _update_centroids(centres, sums, sizes)

    def place(self, profiles: DataFrame) -> DataFrame:
        """Return each customer's `segment` and the `squared_distance` of their profile from the segment mean."""

        def assign_segments(batch: np.ndarray) -> np.ndarray:
            points = impute_means(batch, self.score_means)
            labels = _nearest_centroids(points, self.centres)
            return np.column_stack(
                [labels, ((points - self.means[labels]) ** 2).sum(axis=1)]
            )

        assignments = profiles.select(
            "cust_uuid", map_profiles(assign_segments).alias("located")
        )
        return assignments.selectExpr(
            "cust_uuid",
            "bigint(located[0]) AS segment",
            "located[1] AS squared_distance",
        )


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _update_centroids(
    centres: np.ndarray, sums: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)


def _cluster_stats(
    fill: np.ndarray,
    previous: np.ndarray | None,
    centres: np.ndarray,
    batch: np.ndarray,
) -> np.ndarray:
    """Return each cluster's profile sum, size and number of members reassigned since the `previous` centres."""
    points = impute_means(batch, fill)
    labels = _nearest_centroids(points, centres)
    reassigned = labels != (
        labels if previous is None else _nearest_centroids(points, previous)
    )
    totals = np.zeros((len(centres), NUM_SCORES + 2))
    np.add.at(
        totals, labels, np.column_stack([points, np.ones(len(points)), reassigned])
    )
    return totals


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_nearest_centroids(points, centres)]) ** 2).sum(axis=1)


def _sample_candidates(
    profiles: DataFrame, fill: np.ndarray, sample_size: int, seed: int
) -> np.ndarray:
    """Starting from the mean, add candidates in each pass by sampling profiles weighted by squared distance."""
    candidates = fill[None, :]
    for pass_index in range(_SAMPLING_PASSES):
        weight = map_profiles(
            lambda batch, centres=candidates: _squared_distances(
                impute_means(batch, fill), centres
            )[:, None]
        )
        exp_variate = F.expr(
            f"-ln((shiftrightunsigned(xxhash64(cust_uuid, {seed}, {pass_index}), 12) + 0.5D) / {2**52})"
        )
        weighted_df = profiles.select(
            "cust_uuid", "profile", weight[0].alias("speed")
        ).filter("speed > 0")
        sample = (
            weighted_df.orderBy(exp_variate / F.col("speed"), "cust_uuid")
            .limit(sample_size)
            .toArrow()["profile"]
        )
        candidates = np.vstack(
            [
                candidates,
                impute_means(to_matrix(sample.combine_chunks(), NUM_SCORES), fill),
            ]
        )
        if len(sample) < sample_size:
            break
    return np.unique(candidates, axis=0)


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    fits = [
        _fit_weighted_kmeans(
            points, weights, _kmeans_plus_plus(points, weights, k, rng)
        )
        for _ in range(_INIT_ATTEMPTS)
    ]
    return min(fits, key=lambda centres: weights @ _squared_distances(points, centres))


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize with k-means++: sample each new centre in proportion to its weighted squared distance from the rest."""
    centres = [rng.choice(points, p=weights / weights.sum())]
    cost = weights * ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and cost.any():
        centres.append(rng.choice(points, p=cost / cost.sum()))
        cost = np.minimum(cost, weights * ((points - centres[-1]) ** 2).sum(axis=1))
    return np.array(centres)


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    best_cost = np.inf
    while (cost := weights @ _squared_distances(points, centres)) < best_cost:
        membership = (
            np.eye(len(centres))[_nearest_centroids(points, centres)] * weights[:, None]
        )
        best_cost = cost
        centres = _update_centroids(
            centres, membership.T @ points, membership.sum(axis=0)
        )
    return centres
