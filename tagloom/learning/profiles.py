"""Customer profiles: feature vectors of 28 mean scores used to train the score models."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.feed_layout import ID_COLUMN, SCORE_COLUMNS
from tagloom.functions.matrices import from_matrix, to_matrix
from tagloom.operators.scoring import valid_score_means
from tagloom.scaling.scratch import checkpoint_df

NUM_SCORES = len(SCORE_COLUMNS)


def customer_profiles(feed: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute a `profile` of mean valid scores (null if missing) and any extra `aggregates` per non-null `cust_uuid`.

    The result is checkpointed because every model reads it several times.
    """
    means = valid_score_means().alias("profile")
    valid_df = feed.filter(F.col(ID_COLUMN).isNotNull())
    return checkpoint_df(
        valid_df.groupBy(F.col(ID_COLUMN).alias("cust_uuid")).agg(means, *aggregates)
    )


def is_held_out() -> Column:
    """Return whether the customer is in the deterministic 25% holdout set."""
    return F.substring(F.md5("cust_uuid"), 1, 1) <= "3"


def sum_over_profiles(
    profiles: DataFrame,
    aggregate_batch: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `aggregate_batch` over all profile batches, each passed as a matrix with NaN for missing scores."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += aggregate_batch(to_matrix(batch["profile"], NUM_SCORES))
        indices = np.flatnonzero(total)
        yield pa.record_batch(
            [indices, total.ravel()[indices]], names=["place", "value"]
        )

    partial_sums = profiles.select("profile").mapInArrow(
        sum_partition, "place bigint, value double"
    )
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def map_profiles(transform: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply `transform` to `profile` as an Arrow UDF. It takes a matrix and must return one row per profile."""

    def apply_model(profiles: pa.Array) -> pa.Array:
        return from_matrix(
            transform(to_matrix(profiles, NUM_SCORES)).astype(np.float64)
        )

    return F.arrow_udf(apply_model, "array<double>").asNondeterministic()("profile")


def score_means(profiles: DataFrame) -> np.ndarray:
    """Return the mean of each score, ignoring nulls, or 0 if it has no values."""
    return np.array(
        profiles.selectExpr(
            *(f"coalesce(avg(profile[{i}]), 0D)" for i in range(NUM_SCORES))
        ).first()
    )


def impute_means(profiles: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Replace each missing value with the mean of that score."""
    return np.where(np.isnan(profiles), means, profiles)
