"""Near-duplicate clustering using an exact Jaccard self-join of word n-gram sets over prefix trees.

1. Count every shingle across the corpus and sort each set by ascending frequency. Documents with identical sets are
   represented by the one with the smallest id.
2. Apply prefix filtering: two similar sets must share a prefix element (Chaudhuri et al., 2006). Each prefix element
   assigns its set to a *cell*, keyed by the first document containing that element, so a cluster of near-duplicates
   is co-located in one or two cells.
3. Index each cell's sets in a `PrefixTree` and probe it with the same sets. Large cells are split into blocks, and each
   pair of blocks is a *tile* that can run in a separate task. A tile emits one edge per document, never all pairs.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from tagloom.llm.batches import (
    broadcast,
    packed_schema,
    pack_by_bucket,
    run_bounds,
    splitmix64,
    text_slices,
    unpack_records,
    use_small_batches,
)
from tagloom.llm.components import connected_components
from tagloom.llm.corpus import documents
from tagloom.llm.crowding import (
    LOCAL_REPEATS_SCHEMA,
    find_hot_keys,
    assign_salted_buckets,
    local_repeats,
    count_keys,
)
from tagloom.llm.prefix_tree import PrefixTree
from tagloom.llm.shingles import shingle_sets
from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import (
    broadcast_or_salted_join,
    salted_join,
    get_shuffle_partitions,
)

_SLICE_BYTES = 2 << 20
_OCCURRENCE_DTYPE = np.dtype([("shingle", "<u8"), ("doc_id", "<i8")])
_SHARED_SHINGLE_DTYPE = np.dtype([("doc_id", "<i8"), ("rank", "<i8"), ("cell", "<i8")])
_SETS_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "size", "copies"], pa.int64())
    | {"ranks": pa.binary(), "cells": pa.list_(pa.int64())}
)

# A rank packs the shingle's document frequency, capped at this value, above a 48-bit shingle id.
_MAX_COUNT = (1 << 15) - 1


@dataclass(frozen=True)
class JoinLimits:
    """Settings that control how the join is partitioned across tasks. None of them affects the result.

    Each counting task processes about `shingles_per_task` shingles. A shingle that occurs in `crowded` documents is a
    hot key and is salted across all counting tasks. Each block of a cell holds at most roughly `block_sets` sets and
    `block_elements` elements.
    """

    shingles_per_task: int = 1_500_000
    crowded: int = 10_000
    block_sets: int = 512
    block_elements: int = 500_000


def link_near_copies(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    limits: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Cluster near-duplicates and return one row per document with `doc_id`, `n_shingles` and `component_id`.

    Two documents are linked if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.
    `component_id` is the smallest id in the connected component. Shingles are compared by their 64-bit hashes. Pairs
    already known to be connected are skipped, so the cost of a very large cluster is linear in its size. With
    `count_links`, those pairs are also compared, tile by tile, and an `n_links` column is added.

    A text that is null or has no words has no shingles and no links. A text with fewer than `width` words is a single
    shingle. Rows with a null id are dropped, rows with the same id count as one document, and other columns are
    ignored. An empty corpus returns no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("Need 0 < threshold <= 1 and width >= 1.")
    join = _JaccardJoin(
        Fraction(threshold).limit_denominator(1_000_000), width, count_links, limits
    )
    use_small_batches(docs.sparkSession)
    texts_df = documents(docs)
    stats_df = stored(join.survey(texts_df))
    unique_sets_df = stats_df.groupBy("fingerprint", "size").agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by("spread", "doc_id").alias("spread"),
        F.count("*").alias("copies"),
    )
    unique_sets_df = stored(unique_sets_df)
    edges_df, components_df = join.connect(
        stored(join.ordered_sets(texts_df, stats_df, unique_sets_df))
    )

    labeled_df = unique_sets_df.join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    output_cols = [F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        link_counts_df = edges_df.groupBy(F.col("a").alias("doc_id")).agg(
            F.sum("links").alias("links")
        )
        labeled_df = labeled_df.join(link_counts_df, "doc_id", "left")
        output_cols.append(F.expr("coalesce(links, 0) + copies - 1 AS n_links"))
    members_df = stats_df.select(
        "fingerprint", "doc_id", F.col("size").alias("n_shingles")
    )
    set_labels_df = stored(labeled_df.select("fingerprint", *output_cols))
    return salted_join(members_df, set_labels_df, ["fingerprint"]).drop("fingerprint")


@dataclass(frozen=True)
class _JaccardJoin:
    threshold: Fraction
    width: int
    count_links: bool
    limits: JoinLimits

    def survey(self, texts_df: DataFrame) -> DataFrame:
        """Compute each document's shingle set size and fingerprint. A slice's `repeats` are stored in its first row."""

        def compute_stats(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches, _SLICE_BYTES):
                shingles, sizes = shingle_sets(texts, self.width)
                sets = zip(
                    np.split(shingles, np.cumsum(sizes)[:-1]),
                    texts.doc_ids,
                    strict=True,
                )
                repeats = pa.record_batch(
                    local_repeats(shingles, np.repeat(texts.doc_ids, sizes))
                ).to_struct_array()
                columns = {
                    "doc_id": texts.doc_ids,
                    "size": sizes,
                    "fingerprint": [
                        xxh3_128_digest(s) if len(s) else doc_id.tobytes()
                        for s, doc_id in sets
                    ],
                    "spread": _hash_doc_ids(texts.doc_ids),
                    "repeats": pa.ListArray.from_arrays(
                        [0] + [len(repeats)] * len(sizes), repeats
                    ),
                }
                yield pa.record_batch(columns)

        doc_schema = "doc_id bigint, size bigint, fingerprint binary, spread bigint"
        return texts_df.mapInArrow(
            compute_stats,
            f"{doc_schema}, repeats array<struct<{LOCAL_REPEATS_SCHEMA}>>",
        )

    def ordered_sets(
        self, texts_df: DataFrame, stats_df: DataFrame, unique_sets_df: DataFrame
    ) -> DataFrame:
        """Return each representative document's cells and the sorted ranks of its shared shingles.

        Sets with too few shared shingles to reach the threshold are dropped.
        """
        total_shingles = stats_df.agg(F.sum("size")).first()[0] or 0
        num_buckets = max(
            math.ceil(total_shingles / self.limits.shingles_per_task),
            get_shuffle_partitions(texts_df),
        )
        hot_keys = broadcast(
            texts_df.sparkSession,
            find_hot_keys(stats_df.select(F.inline("repeats")), self.limits.crowded),
        )

        def bucket_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches, _SLICE_BYTES):
                shingles, sizes = shingle_sets(texts, self.width)
                doc_ids = np.repeat(texts.doc_ids, sizes)
                bucket_ids = assign_salted_buckets(
                    shingles, doc_ids, hot_keys.value.places(shingles) >= 0, num_buckets
                )
                yield pack_by_bucket(
                    _OCCURRENCE_DTYPE, bucket_ids, shingle=shingles, doc_id=doc_ids
                )

        def rank_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shingles, doc_ids = unpack_records(_OCCURRENCE_DTYPE, batches)
            key_counts, key_idx = count_keys(shingles, doc_ids)
            hot_idx = hot_keys.value.places(key_counts.keys)
            is_shared = ((key_counts.occurrences > 1) | (hot_idx >= 0))[key_idx]
            doc_ids = doc_ids[is_shared]
            key_idx = key_idx[is_shared].astype(np.int64)
            shingle_ids = key_idx * num_buckets + TaskContext.get().partitionId()
            ranks = (
                np.minimum(key_counts.occurrences[key_idx], _MAX_COUNT - 1) << 48
                | shingle_ids
            )
            cells = key_counts.first_doc[key_idx]
            hot_idx = hot_idx[key_idx]
            ranks[hot_idx >= 0] = _MAX_COUNT << 48 | hot_idx[hot_idx >= 0]
            cells[hot_idx >= 0] = hot_keys.value.first_doc[hot_idx[hot_idx >= 0]]
            yield pack_by_bucket(
                _SHARED_SHINGLE_DTYPE,
                _hash_doc_ids(doc_ids) % num_buckets,
                doc_id=doc_ids,
                rank=ranks,
                cell=cells,
            )

        shingles_df = texts_df.mapInArrow(
            bucket_shingles, packed_schema(_OCCURRENCE_DTYPE)
        ).repartitionById(num_buckets, "bucket")
        ranks_by_bucket = shingles_df.mapInArrow(
            rank_shingles, packed_schema(_SHARED_SHINGLE_DTYPE)
        ).groupBy("bucket")
        representatives_df = unique_sets_df.selectExpr(
            f"CAST(spread % {num_buckets} AS int) AS bucket", "doc_id", "size", "copies"
        )
        return ranks_by_bucket.cogroup(
            representatives_df.groupBy("bucket")
        ).applyInArrow(
            lambda left, right: self._assemble(left, right),
            from_arrow_schema(_SETS_SCHEMA),
        )

    def _assemble(
        self, ranked_shingles: pa.Table, representatives: pa.Table
    ) -> pa.Table:
        doc_ids, ranks, cells = unpack_records(
            _SHARED_SHINGLE_DTYPE, ranked_shingles.to_batches()
        )
        order = np.argsort(doc_ids, kind="stable")
        bounds = run_bounds(doc_ids[order])
        indices_by_doc = dict(
            zip(doc_ids[order[bounds[:-1]]].tolist(), np.split(order, bounds[1:-1]))
        )
        rows = []
        for row in representatives.drop_columns("bucket").to_pylist():
            indices = indices_by_doc.get(row["doc_id"], ())
            prefix_len = (
                len(indices) - math.ceil(self.threshold * row["size"]) + 1
                if len(indices)
                else 0
            )
            if prefix_len > 0:
                indices = indices[np.argsort(ranks[indices])]
                rows.append(
                    row
                    | {
                        "ranks": ranks[indices].tobytes(),
                        "cells": np.unique(cells[indices[:prefix_len]]),
                    }
                )
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    def connect(self, sets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the edges emitted by the tiles and the resulting connected components."""
        members_df = sets_df.withColumn("cell", F.explode("cells"))
        fill_ratio = F.expr(
            f"greatest(1D / {self.limits.block_sets}, least(1D, size / {self.limits.block_elements}))"
        )
        members_df = members_df.withColumn("fill", fill_ratio.cast("decimal(10, 9)"))
        block_counts_df = members_df.groupBy("cell").agg(
            F.ceil(F.sum("fill")).cast("bigint").alias("blocks")
        )
        split_cells_df = stored(block_counts_df.where("blocks > 1"))
        num_cells, max_blocks = split_cells_df.agg(
            F.count("*"), F.max("blocks")
        ).first()
        members_df = broadcast_or_salted_join(
            members_df, split_cells_df, num_cells, ["cell"], "left"
        ).fillna(1, ["blocks"])

        # Unless counting links, first pair only blocks at most one apart, which connects a near-duplicate cluster.
        radius = "blocks" if self.count_links else "1"
        blocked_df = members_df.withColumn(
            "block", F.expr("pmod(xxhash64(doc_id, cell), blocks)")
        )
        edges_df = self._link_tiles(
            blocked_df,
            f"sequence(greatest(block - {radius}, 0), least(block + {radius}, blocks - 1))",
        )
        if self.count_links:
            edges_df = stored(edges_df)
        components_df = connected_components(edges_df)
        if self.count_links or (max_blocks or 0) <= 2:
            return edges_df, components_df
        new_edges_df = self._link_outsiders(
            members_df.where("blocks > 2"), components_df
        )
        if not new_edges_df.isEmpty():
            components_df = connected_components(
                components_df.toDF("a", "b").unionByName(new_edges_df.select("a", "b"))
            )
        return edges_df, components_df

    def _link_outsiders(
        self, members_df: DataFrame, components_df: DataFrame
    ) -> DataFrame:
        """Compare the sets outside each cell's largest component with the whole cell, so that no edge is missed."""
        labels_df = components_df.toDF("doc_id", "known")
        members_df = members_df.join(labels_df, "doc_id", "left").withColumn(
            "known", F.coalesce("known", "doc_id")
        )
        component_sizes_df = members_df.groupBy("cell", "known").agg(
            F.sum("fill").alias("fill")
        )
        cells_df = component_sizes_df.groupBy("cell").agg(
            F.expr("max_by(known, struct(fill, known)) AS largest"),
            F.expr("CAST(ceil(sum(fill) - max(fill)) AS bigint) AS outer_blocks"),
        )
        cells_df = stored(cells_df.where("outer_blocks > 0"))
        if not (num_cells := cells_df.count()):
            return components_df.toDF("a", "b").limit(0)
        hash_expr = "xxhash64(doc_id, cell)"
        block_expr = f"IF(known = largest, outer_blocks + pmod({hash_expr}, blocks), pmod({hash_expr}, outer_blocks))"
        blocked_df = broadcast_or_salted_join(
            members_df, cells_df, num_cells, ["cell"]
        ).withColumn("block", F.expr(block_expr))
        partners_expr = (
            "sequence(0L, outer_blocks + IF(known = largest, 0, blocks) - 1)"
        )
        return stored(
            self._link_tiles(
                blocked_df.withColumn("doc_id", F.col("known")), partners_expr
            )
        )

    def _link_tiles(self, blocked_df: DataFrame, partners_expr: str) -> DataFrame:
        tiled_df = blocked_df.withColumn(
            "partner", F.explode(F.expr(partners_expr))
        ).selectExpr(
            "cell",
            "least(block, partner) AS lower",
            "greatest(block, partner) AS upper",
            "block",
            *_SETS_SCHEMA.names,
        )
        return tiled_df.groupBy("cell", "lower", "upper").applyInArrow(
            lambda tile: self._link_tile(tile), "a bigint, b bigint, links bigint"
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Link each set `a` to the smallest id `b` in its component within this tile. Equal ids count as connected."""
        doc_ids, sizes, copies, block_ids = (
            tile[name].to_numpy() for name in ("doc_id", "size", "copies", "block")
        )
        cell, lower, upper = (
            tile[name][0].as_py() for name in ("cell", "lower", "upper")
        )
        build_rows = np.flatnonzero(block_ids == lower)
        probe_rows = np.flatnonzero(block_ids == upper)
        labels = doc_ids.copy()
        link_counts = np.zeros(len(doc_ids), np.int64)

        # To avoid double counting, a pair that shares several cells is counted only in the first one.
        cells_by_row = tile["cells"].to_pylist() if self.count_links else []
        rows_by_cell = defaultdict(list)
        for row, cells in enumerate(cells_by_row):
            for earlier_cell in cells[: cells.index(cell)]:
                rows_by_cell[earlier_cell].append(row)

        def should_compare(build_idx: int, candidates: np.ndarray) -> np.ndarray:
            row = build_rows[build_idx]
            other_rows = probe_rows[candidates]
            if self.count_links:
                is_eligible = ~np.isin(
                    other_rows,
                    [r for cell_id in cells_by_row[row] for r in rows_by_cell[cell_id]],
                )
            else:
                is_eligible = labels[other_rows] != labels[row]
            return is_eligible & (other_rows > row) if lower == upper else is_eligible

        if len(doc_ids) > 1 and len(build_rows) and len(probe_rows):
            sets = [
                np.frombuffer(ranks, np.int64) for ranks in tile["ranks"].to_pylist()
            ]
            tree = PrefixTree([sets[row] for row in build_rows], sizes[build_rows])
            for build_idx, matches in tree.search(
                [sets[row] for row in probe_rows],
                sizes[probe_rows],
                self.threshold,
                should_compare,
            ):
                row, other_rows = build_rows[build_idx], probe_rows[matches]
                link_counts[row] += copies[other_rows].sum()
                link_counts[other_rows] += copies[row]
                labels_to_merge = np.append(labels[other_rows], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        has_links = link_counts > 0
        return pa.table(
            {
                "a": doc_ids[has_links],
                "b": labels[has_links],
                "links": link_counts[has_links],
            }
        )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return (splitmix64(doc_ids) >> 1).view(np.int64)
