"""Frequent itemset and association rule mining over customer tags.

Support is counted level by level within each customer partition, and only the counts are shuffled (count distribution,
Agrawal and Shafer 1996). MLlib's FP-growth would send all customers with a given tag to one task, which causes heavy
skew with so few tags. Candidates are generated by a self-join and counted one chunk per pass, so their number is not
limited. The counting tasks read each chunk from shared storage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.matrices import incidence_matrix, to_lists
from tagloom.functions.tags import tag_set
from tagloom.scaling.scratch import checkpoint_df, stored

# Approximate number of candidates a task holds in memory at once.
CANDIDATES_PER_PASS = 200_000

_CANDIDATES_PER_STEP = 2048


@dataclass(frozen=True)
class FrequentTagSets:
    """Frequent itemsets (sorted `tags` and their support count, `holders`) and the total number of customers."""

    sets: DataFrame
    customers: int

    def rules(self, min_confidence: float = 0.75) -> DataFrame:
        """Generate association rules `given_tags` -> `implied_tag`, with `holders`, `confidence` and `lift`."""
        antecedents = self.sets.selectExpr(
            "tags AS given_tags", "holders AS given_holders"
        )
        consequents = self.sets.filter("size(tags) = 1").selectExpr(
            "tags[0] AS implied_tag", "holders AS implied_holders"
        )
        return (
            self.sets.withColumn("implied_tag", F.explode("tags"))
            .withColumn("given_tags", F.expr("array_remove(tags, implied_tag)"))
            .join(antecedents, "given_tags")
            .withColumn("confidence", F.expr("holders / given_holders"))
            .filter(F.col("confidence") >= min_confidence)
            .join(consequents, "implied_tag")
            .withColumn(
                "lift",
                F.col("confidence") / (F.col("implied_holders") / self.customers),
            )
            .select("given_tags", "implied_tag", "holders", "confidence", "lift")
        )


def frequent_tag_sets(
    customers: DataFrame,
    min_percent: int = 2,
    min_count: int = 10,
    candidates_per_pass: int = CANDIDATES_PER_PASS,
) -> FrequentTagSets:
    """Find itemsets of any size whose support is at least `min_percent` of customers and at least `min_count`."""
    baskets = checkpoint_df(customers.select(tag_set("tags").alias("tags")))
    num_customers = baskets.count()
    min_support = max(min_count, -(-num_customers * min_percent // 100))

    tag_counts = baskets.selectExpr("explode(tags) AS tag").groupBy("tag").count()
    levels = [
        stored(
            tag_counts.filter(F.col("count") >= min_support).selectExpr(
                "array(tag) AS tags", "count AS holders"
            )
        )
    ]
    blocks = checkpoint_df(
        baskets.mapInArrow(_to_basket_blocks, "baskets array<array<string>>")
    )
    while True:
        candidates = stored(_generate_candidates(levels[-1]))
        num_passes = -(-candidates.count() // candidates_per_pass)
        if not num_passes:
            return FrequentTagSets(reduce(DataFrame.unionByName, levels), num_customers)
        partitioned = candidates.withColumn(
            "chunk", F.pmod(F.xxhash64("tags"), F.lit(num_passes))
        ).repartition(num_passes, "chunk")
        # Writing to Parquet drops empty partitions, each of which would launch one task per partition of `blocks`.
        chunks = stored(
            partitioned.groupBy("chunk").agg(F.collect_list("tags").alias("candidates"))
        )
        levels.append(_count_support(blocks, chunks, min_support))


def _to_basket_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            [to_lists(batch["tags"], np.array([len(batch)]))], names=["baskets"]
        )


def _generate_candidates(frequent_sets: DataFrame) -> DataFrame:
    """Generate Apriori candidates: (k + 1)-itemsets whose k-subsets are all frequent."""
    prefixed = frequent_sets.selectExpr(
        "slice(tags, 1, size(tags) - 1) AS stem", "element_at(tags, -1) AS last"
    )
    prefix_pairs = prefixed.join(
        prefixed.withColumnRenamed("last", "added"), "stem"
    ).filter("last < added")
    candidates = prefix_pairs.selectExpr(
        "concat(stem, array(last, added)) AS candidate"
    )
    subsets = candidates.selectExpr(
        "*",
        "explode(transform(candidate, tag -> array_remove(candidate, tag))) AS tags",
    )
    subset_counts = (
        subsets.join(frequent_sets, "tags", "left_semi").groupBy("candidate").count()
    )
    return subset_counts.filter("count = size(candidate)").selectExpr(
        "candidate AS tags"
    )


def _count_support(blocks: DataFrame, chunks: DataFrame, min_support: int) -> DataFrame:
    # The hint prevents a broadcast join, which would first collect one side to the driver.
    pairs = chunks.hint("shuffle_replicate_nl").crossJoin(blocks)
    partial_counts = pairs.mapInArrow(
        _count_chunk_block_pairs, "tags array<string>, holders bigint"
    )
    return stored(
        partial_counts.groupBy("tags")
        .agg(F.sum("holders").alias("holders"))
        .filter(F.col("holders") >= min_support)
    )


def _count_chunk_block_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pairs = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for _, chunk_pairs in groupby(pairs, lambda pair: pair["chunk"][0].as_py()):
        first = next(chunk_pairs)
        yield _count_chunk(
            first["candidates"].flatten(),
            (pair["baskets"].flatten() for pair in chain([first], chunk_pairs)),
        )


def _count_chunk(candidates: pa.Array, blocks: Iterator[pa.Array]) -> pa.RecordBatch:
    encoded = candidates.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    itemsets = encoded.indices.to_numpy().reshape(len(candidates), -1)
    support = np.zeros(len(itemsets), dtype=np.int64)
    for baskets in blocks:
        # Build one customer bitmap per tag. An itemset's support is the popcount of the AND of its tags' bitmaps.
        bitmaps = np.ascontiguousarray(
            np.packbits(incidence_matrix(baskets, vocabulary).T > 0, axis=1)
        )
        for start in range(0, len(itemsets), _CANDIDATES_PER_STEP):
            step = slice(start, start + _CANDIDATES_PER_STEP)
            intersection = np.bitwise_and.reduce(bitmaps[itemsets[step]], axis=1)
            support[step] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    observed = itemsets[support > 0]
    tags = to_lists(
        vocabulary.take(observed.ravel()), np.full(len(observed), observed.shape[1])
    )
    return pa.record_batch([tags, support[support > 0]], names=["tags", "holders"])
