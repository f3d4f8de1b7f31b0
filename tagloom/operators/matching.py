"""Match customers to marketing groups by tag overlap.

Both sides are compared as tag sets: trimmed, deduplicated and case-sensitive. Two strategies produce the same result:

* Matrix: a catalogue within the size limit is sent to the tasks as a sparse tag-by-group matrix. Each customer batch is
  matched locally by matrix multiplication, with no shuffle and no row per customer-group pair.
* Join: a larger catalogue is joined on the tag. Every tag is a hot key, so the join is salted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.matrices import (
    incidence_matrix,
    list_lengths,
    to_lists,
    top_k_per_row,
)
from tagloom.functions.tags import tag_set
from tagloom.functions.text import WHITE_SPACE, fingerprint, or_blank
from tagloom.scaling.skew import salted_join, get_shuffle_partitions

# Sentinel group id for customers who share no tag with any group.
NO_GROUP = ""

# Limits for the matrix strategy: total group-tag entries, and matrix cells a task holds in memory at a time (64 MB).
MAX_LISTED_TAGS = 1_000_000
MAX_MATRIX_CELLS = 16_000_000

_CELLS_PER_CHUNK = 250_000
_MAX_SALTS = 256
_MATCHES_SCHEMA = (
    "array<struct<group_uuid: string, tag_overlap: bigint, tag_count: bigint>>"
)


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria for selecting matches among the groups that share a tag with a customer.

    top: keep the top N matches, best first, breaking ties by smallest id. None keeps all, in no guaranteed order.
    relative: rank by Jaccard similarity instead of the number of shared tags.
    leaders_only: keep only the groups tied for the highest score.
    min_share: minimum fraction of the group's tags that the customer must have.
    max_missing: maximum number of the group's tags that the customer may lack.
    """

    top: int | None = None
    relative: bool = False
    leaders_only: bool = False
    min_share: float = 0.0
    max_missing: float = math.inf


def get_group_tag_sets(groups: DataFrame) -> DataFrame:
    """Return each `group_uuid` with its tag set as `group_tags`."""
    return groups.select("group_uuid", tag_set("tags").alias("group_tags"))


def tag_overlap(df: DataFrame, left: str, right: str) -> DataFrame:
    """Add `tag_overlap`, the number of distinct tags shared by two array columns."""
    return df.withColumn(
        "tag_overlap",
        F.size(F.array_intersect(tag_set(left), tag_set(right))).cast("bigint"),
    )


class GroupMatcher:
    """Matches DataFrames with a `tags` array column against a group catalogue."""

    def __init__(self, groups: DataFrame, max_listed_tags: int = MAX_LISTED_TAGS):
        self._catalogue = get_group_tag_sets(groups)
        exploded = self._catalogue.select(
            "group_uuid", F.explode_outer("group_tags").alias("tag")
        )
        group_tags = exploded.limit(max_listed_tags + 1).toArrow()
        self.has_groups = len(group_tags) > 0
        self._matrix = (
            _GroupMatrix.of(group_tags)
            if 0 < len(group_tags) <= max_listed_tags
            else None
        )

    def with_matches(
        self, customers: DataFrame, criteria: MatchCriteria = MatchCriteria()
    ) -> DataFrame:
        """Add `matches`, a possibly empty array of structs with `group_uuid`, `tag_overlap` and the group's `tag_count`."""
        if not self.has_groups:
            return customers.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
        if self._matrix is None:
            return _match_by_join(customers, self._catalogue, criteria)
        return _match_by_matrix(customers, self._matrix, criteria)

    def count_matches(
        self, customers: DataFrame, criteria: MatchCriteria = MatchCriteria()
    ) -> DataFrame:
        """Count `customers` per matched `group_uuid`. The matrix strategy does not emit a row per pair."""
        if self._matrix is None:
            counts = self.with_matches(customers, criteria).selectExpr(
                "inline(matches)", "1L AS customers"
            )
        else:
            counts = _count_by_matrix(customers, self._matrix, criteria)
        return counts.groupBy("group_uuid").agg(F.sum("customers").alias("customers"))

    def assign(self, customers: DataFrame, relative: bool = False) -> DataFrame:
        """Add the `group_uuid`, `tag_overlap` and `tag_count` of each customer's best match.

        Unmatched customers get '' and zeros. Returns no rows if the catalogue is empty.
        """
        matched = self.with_matches(
            customers, MatchCriteria(top=1, relative=relative)
        ).filter(F.lit(self.has_groups))
        best_match_columns = {
            "group_uuid": or_blank(F.expr("get(matches, 0).group_uuid")),
            "tag_overlap": F.expr("coalesce(get(matches, 0).tag_overlap, 0)"),
            "tag_count": F.expr("coalesce(get(matches, 0).tag_count, 0)"),
        }
        return matched.withColumns(best_match_columns).drop("matches")


def assign_groups(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each customer's highest `tag_overlap` and its `group_uuid`, breaking ties by smallest id."""
    return GroupMatcher(groups).assign(customers).drop("tag_count")


def score_group_pairs(
    customers: DataFrame, groups: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per matching customer-group pair, adding `group_uuid`, `tag_overlap` and `tag_count`."""
    return (
        GroupMatcher(groups)
        .with_matches(customers, criteria)
        .select(*customers.columns, F.inline("matches"))
    )


def select_best_group(
    pairs: DataFrame, by: Sequence[str] = ("cust_uuid",)
) -> DataFrame:
    """Select the `group_uuid` with the highest `tag_overlap` per key (smallest id on ties), or '' if the overlap is 0."""
    best_matches = pairs.groupBy(*by).agg(
        F.expr("min(struct(-tag_overlap AS rank, group_uuid)) AS best")
    )
    group_id = F.when(F.col("best.rank") < 0, F.col("best.group_uuid")).otherwise(
        NO_GROUP
    )
    return best_matches.select(
        *by, group_id.alias("group_uuid"), (-F.col("best.rank")).alias("tag_overlap")
    )


@dataclass(frozen=True)
class _GroupMatrix:
    """Sparse tag-by-group matrix in CSR layout: `listers[bounds[n] : bounds[n + 1]]` holds the group indices for tag `n`.

    Groups are sorted by id, so taking the first of equal scores breaks ties by smallest id.
    """

    ids: pa.Array
    sizes: np.ndarray
    tags: pa.Array
    bounds: np.ndarray
    listers: np.ndarray

    @classmethod
    def of(cls, group_tags: pa.Table) -> "_GroupMatrix":
        ids = pc.unique(group_tags["group_uuid"]).sort()
        group_tags = group_tags.drop_null().sort_by("tag")
        tags, counts = pc.value_counts(group_tags["tag"]).flatten()
        group_idx = pc.index_in(group_tags["group_uuid"], ids).to_numpy()
        return cls(
            ids,
            np.bincount(group_idx, minlength=len(ids)),
            tags,
            np.append(0, np.cumsum(counts)),
            group_idx,
        )

    def matches(self, customer_tags: pa.Array, criteria: MatchCriteria) -> pa.Array:
        chunks = []
        for overlap, customer_idx, group_idx in self._select(customer_tags, criteria):
            fields = [
                self.ids.take(group_idx),
                overlap[customer_idx, group_idx].astype(np.int64),
                self.sizes[group_idx],
            ]
            match_structs = pa.StructArray.from_arrays(
                fields, ["group_uuid", "tag_overlap", "tag_count"]
            )
            chunks.append(
                to_lists(
                    match_structs, np.bincount(customer_idx, minlength=len(overlap))
                )
            )
        return pa.concat_arrays(chunks)

    def counts(self, customer_tags: pa.Array, criteria: MatchCriteria) -> np.ndarray:
        return sum(
            np.bincount(group_idx, minlength=len(self.ids))
            for _, _, group_idx in self._select(customer_tags, criteria)
        )

    def _select(
        self, customer_tags: pa.Array, criteria: MatchCriteria
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the overlap matrix and the row and column indices of the matches for each chunk of customers."""
        sizes = self.sizes.astype(np.float64)
        min_overlap = np.ceil(
            np.maximum(sizes * criteria.min_share, sizes - criteria.max_missing)
        ).astype(np.float32)
        for chunk, overlap in self._overlaps(customer_tags):
            score = overlap * (overlap >= min_overlap)
            if criteria.relative:
                score = score / np.maximum(
                    list_lengths(chunk)[:, None] + sizes - overlap, 1
                )
            if criteria.leaders_only:
                score *= score == score.max(axis=1, keepdims=True)
            yield overlap, *(
                np.nonzero(score > 0)
                if criteria.top is None
                else top_k_per_row(score, criteria.top)
            )

    def _overlaps(
        self, customer_tags: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each chunk of customers with its customer-by-group overlap matrix.

        Only the rows for tags present in the batch are densified, in blocks if they would exceed `MAX_MATRIX_CELLS`.
        """
        batch_tags = pc.utf8_trim(pc.unique(customer_tags.flatten()), WHITE_SPACE)
        tag_indices = np.flatnonzero(pc.is_in(self.tags, batch_tags))
        blocks = list(
            batched(tag_indices.tolist(), max(MAX_MATRIX_CELLS // len(self.ids), 1))
        ) or [()]

        @lru_cache(maxsize=1)
        def densify(block: tuple[int, ...]) -> tuple[pa.Array, np.ndarray]:
            matrix = np.zeros((len(block), len(self.ids)), dtype=np.float32)
            for row, tag_idx in enumerate(block):
                matrix[
                    row, self.listers[self.bounds[tag_idx] : self.bounds[tag_idx + 1]]
                ] = 1
            return self.tags.take(np.array(block, int)), matrix

        chunk_size = max(16, _CELLS_PER_CHUNK // max(len(blocks[0]), len(self.ids)))
        for start in range(0, max(len(customer_tags), 1), chunk_size):
            chunk = customer_tags.slice(start, chunk_size)
            yield chunk, reduce(
                np.add,
                (
                    incidence_matrix(chunk, tags, WHITE_SPACE) @ rows
                    for tags, rows in map(densify, blocks)
                ),
            )


def _matrix_input(criteria: MatchCriteria) -> Column:
    # Tasks normalize the tags themselves, but Jaccard similarity also needs the size of the normalized set.
    return tag_set("tags") if criteria.relative else F.col("tags")


def _match_by_matrix(
    customers: DataFrame, matrix: _GroupMatrix, criteria: MatchCriteria
) -> DataFrame:
    def match_groups(tags: pa.Array) -> pa.Array:
        return matrix.matches(tags, criteria)

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from re-evaluating it in later filters.
    match_udf = F.arrow_udf(match_groups, _MATCHES_SCHEMA).asNondeterministic()
    return customers.withColumn("matches", match_udf(_matrix_input(criteria)))


def _count_by_matrix(
    customers: DataFrame, matrix: _GroupMatrix, criteria: MatchCriteria
) -> DataFrame:
    def count_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (matrix.counts(batch[0], criteria) for batch in batches),
            np.zeros(len(matrix.ids), np.int64),
        )
        yield pa.record_batch(
            [matrix.ids, counts], names=["group_uuid", "customers"]
        ).filter(counts > 0)

    tags = customers.select(_matrix_input(criteria).alias("tags"))
    return tags.mapInArrow(
        count_partition_matches, "group_uuid string, customers bigint"
    )


def _match_by_join(
    customers: DataFrame, catalogue: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    # Match each distinct tag set once. Each set hashes to one salt, and the catalogue is replicated across all salts.
    num_salts = min(get_shuffle_partitions(customers), _MAX_SALTS)
    keyed_customers = customers.withColumn("_tag_set", fingerprint(tag_set("tags")))
    customer_tags = (
        keyed_customers.select("_tag_set", tag_set("tags").alias("tags"))
        .distinct()
        .withColumn("salt", F.pmod(F.hash("_tag_set"), F.lit(num_salts)))
        .selectExpr(
            "_tag_set", "salt", "size(tags) AS held_count", "explode(tags) AS tag"
        )
    )
    group_tags = catalogue.selectExpr(
        "group_uuid",
        "CAST(size(group_tags) AS bigint) AS tag_count",
        "explode(group_tags) AS tag",
    ).withColumn("salt", F.expr(f"explode(sequence(0, {num_salts - 1}))"))

    overlap = F.col("tag_overlap")
    tag_count = F.col("tag_count")
    score = (
        overlap / (F.col("held_count") + tag_count - overlap)
        if criteria.relative
        else overlap
    )
    pairs = (
        customer_tags.join(group_tags, ["tag", "salt"])
        .groupBy("_tag_set", "held_count", "group_uuid", "tag_count")
        .agg(F.count("*").alias("tag_overlap"))
        .filter(
            (overlap >= tag_count * criteria.min_share)
            & (tag_count - overlap <= criteria.max_missing)
        )
    )
    if criteria.leaders_only:
        score_rank = F.rank().over(Window.partitionBy("_tag_set").orderBy(score.desc()))
        pairs = pairs.withColumn("place", score_rank).filter("place = 1")
    rank_window = Window.partitionBy("_tag_set").orderBy(score.desc(), "group_uuid")
    pairs = pairs.withColumn("rank", F.row_number().over(rank_window))
    if criteria.top is not None:
        pairs = pairs.filter(F.col("rank") <= criteria.top)
    ranked = F.expr(
        "sort_array(collect_list(struct(rank, struct(group_uuid, tag_overlap, tag_count) AS found))).found"
    )
    matches = pairs.groupBy("_tag_set").agg(ranked.alias("matches"))
    return salted_join(keyed_customers, matches, ["_tag_set"], "left").select(
        *customers.columns,
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )
