"""Detect and salt hot keys: hash keys so frequent that sending all their records to one task would cause skew."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.batches import run_bounds, splitmix64

LOCAL_REPEATS_SCHEMA = "key bigint, occurrences bigint, first_doc bigint"

# Caps the broadcast size (24 bytes per key). Keys beyond the cap are treated as regular keys; results remain exact.
MAX_HOT_KEYS = 1_000_000


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with the occurrence count and minimum document ID of each."""

    keys: np.ndarray
    occurrences: np.ndarray
    first_doc: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each given key, or -1 if it is absent."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, indices, -1)


def count_keys(keys: np.ndarray, doc_ids: np.ndarray) -> tuple[KeyCounts, np.ndarray]:
    """Count key occurrences in documents. Also return the inverse index mapping each occurrence to its distinct key."""
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    counts = np.diff(bounds)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return (
        KeyCounts(
            keys[order[bounds[:-1]]],
            counts,
            np.minimum.reduceat(doc_ids[order], bounds[:-1]),
        ),
        inverse,
    )


def local_repeats(keys: np.ndarray, doc_ids: np.ndarray) -> dict[str, pa.Array]:
    """Return `LOCAL_REPEATS_SCHEMA` columns for hot key candidates: keys that occur at least three times in a slice."""
    counts, _ = count_keys(keys, doc_ids)
    is_candidate = counts.occurrences > 2
    columns = {
        "key": counts.keys.view(np.int64),
        "occurrences": counts.occurrences,
        "first_doc": counts.first_doc,
    }
    return {name: pa.array(values[is_candidate]) for name, values in columns.items()}


def find_hot_keys(local_counts: DataFrame, min_count: int) -> KeyCounts:
    """Return keys whose `local_repeats` counts total at least `min_count`. They affect partitioning, never results."""
    totals = local_counts.groupBy("key").agg(
        F.sum("occurrences").alias("total"), F.min("first_doc")
    )
    hot_keys = (
        totals.filter(F.col("total") >= min_count)
        .orderBy(F.desc("total"), "key")
        .limit(MAX_HOT_KEYS)
    )
    keys, occurrences, first_doc = (
        column.to_numpy() for column in hot_keys.toArrow().columns
    )
    order = np.argsort(keys.view(np.uint64))
    return KeyCounts(keys.view(np.uint64)[order], occurrences[order], first_doc[order])


def assign_salted_buckets(
    keys: np.ndarray, doc_ids: np.ndarray, is_hot: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Bucket each occurrence by the upper 32 bits of its key, or by a hash of its document ID for hot keys."""
    hashes = keys >> 32
    hashes[is_hot] = splitmix64(doc_ids[is_hot]) >> 32
    return (hashes * np.uint64(num_buckets)) >> 32
