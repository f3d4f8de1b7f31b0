"""Count item co-occurrences in lists without exploding each list into one row per pair."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.matrices import incidence_matrix

# Maximum cells per matrix. Larger batches are halved recursively, and a single long list is multiplied in blocks.
# Counts below this limit are also exact in 32-bit floats.
_MAX_CELLS = 2**24


def count_cooccurrences(
    df: DataFrame, items_col: str, by: str | None = None
) -> DataFrame:
    """Return each co-occurring pair `item_a` < `item_b` with its list counts: `both`, `count_a` and `count_b`.

    Lists must contain strings. Counts are grouped by the non-null string column `by`, if given. Each task converts a
    batch to a list-by-item incidence matrix X and computes the batch's counts as X.T @ X.
    """
    lists = df.select(
        (F.col(by) if by else F.lit("")).alias("key"), F.col(items_col).alias("items")
    )
    partial_counts = lists.mapInArrow(
        _count_batches, "key string, item_a string, item_b string, lists bigint"
    )
    counts = partial_counts.groupBy("key", "item_a", "item_b").agg(
        F.sum("lists").alias("both")
    )
    diagonal = F.max(F.expr("IF(item_a = item_b, both, 0)"))
    item_counts = {
        f"count_{side}": diagonal.over(Window.partitionBy("key", f"item_{side}"))
        for side in "ab"
    }
    pairs = counts.withColumns(item_counts).filter("item_a != item_b")
    return pairs.withColumnRenamed("key", by) if by else pairs.drop("key")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key in pc.unique(batch["key"]):
            yield from _count_item_pairs(
                key, batch["items"].filter(pc.equal(batch["key"], key))
            )


def _count_item_pairs(key: pa.Scalar, lists: pa.Array) -> Iterator[pa.RecordBatch]:
    items = pc.unique(lists.flatten()).drop_null().sort()
    if len(lists) > 1 and len(items) * max(len(items), len(lists)) > _MAX_CELLS:
        midpoint = len(lists) // 2
        yield from _count_item_pairs(key, lists[:midpoint])
        yield from _count_item_pairs(key, lists[midpoint:])
        return
    incidence = incidence_matrix(lists, items)
    block_size = max(_MAX_CELLS // max(len(items), 1), 1)
    for start in range(0, len(items), block_size):
        counts = np.triu(incidence[:, start : start + block_size].T @ incidence, start)
        a, b = np.nonzero(counts)
        columns = [
            pa.repeat(key, len(a)),
            items.take(a + start),
            items.take(b),
            counts[a, b].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["key", "item_a", "item_b", "lists"])
