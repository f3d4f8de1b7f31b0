"""Exact nearest-neighbour search by Jaccard similarity of customer tags, without an all-pairs comparison.

With only a few dozen tags, any bucket keyed by a single tag or MinHash band holds a fixed fraction of all customers.
This module extends prefix filtering by recursively splitting buckets until that fraction is small:

* Customers are deduplicated into distinct tag sets, called profiles, with tags ordered by ascending frequency.
* A profile is assigned to one bucket for each tag that could be its first shared tag with a neighbour. This prefix is
  short because a neighbour can be missing only a few of the profile's tags.
* A hot bucket is split on the next possible shared tag. Each split replicates profiles, so the hot threshold is a
  fraction of all profiles: more customers increase the bucket size rather than the replication factor.
* Every other bucket goes to a task, which splits it locally (no shuffle) while worthwhile, then compares in blocks.
* Two profiles may share only the tags in a hot bucket's key. In that case the best matches are the bucket's shortest
  profiles, so no comparison is needed.
* Long profiles have too high a fan-out when split. Their buckets are divided into tiles, which tasks search pairwise.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.matrices import incidence_matrix, list_lengths, to_lists
from tagloom.functions.quoting import sql_texts
from tagloom.functions.tags import tag_set
from tagloom.functions.text import fingerprint
from tagloom.scaling.bounded import broadcast_if_small
from tagloom.scaling.scratch import checkpoint_df
from tagloom.scaling.skew import salted_join, get_shuffle_partitions

# A bucket with this many profiles uses tens of megabytes of task memory.
MAX_BUCKET_SIZE = 500_000

# A bucket is hot if it exceeds this fraction of all profiles, unless it is small in absolute terms.
_HOT_BUCKET_SHARE = 1 / 32
_SMALL_BUCKET_SIZE = 1024

# A task splits a bucket above this size only if the split leaves at most this fraction of its candidate pairs.
_UNSPLIT_IN_TASK = 8192
_PAIRS_AFTER_SPLIT = 0.9

# Block dimensions (profiles by candidate neighbours) for comparisons within a task.
_BLOCK_PROFILES = 512
_BLOCK_PARTNERS = 1024

# Only this many of the most common tags are ranked by frequency; any fixed tag order gives the same result.
_RANKED_TAGS = 256

# Each tag a profile can still skip multiplies its worst-case bucket count by roughly this factor. Splitting usually
# stops well before the worst case, so tiling is used only when it is many times cheaper.
_BRANCHES_PER_SKIP = 6
_BRANCHES_PER_TILE = 64

_PAIR_COLUMNS = ["profile", "partner", "similarity"]

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def similar_customers(
    customers: DataFrame,
    num_neighbours: int = 5,
    min_similarity: float = 0.7,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return up to `num_neighbours` (`neighbour_uuid`, `similarity`) rows per `cust_uuid` that meet `min_similarity`.

    `max_bucket` roughly caps the number of profiles compared with each other. It affects cost but not the result.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")
    tagged = customers.filter("cust_uuid IS NOT NULL").select(
        "cust_uuid", tag_set("tags").alias("tags")
    )
    members = checkpoint_df(tagged.withColumn("digest", fingerprint("tags"))).filter(
        "size(tags) > 0"
    )
    profiles = checkpoint_df(_build_profiles(members, num_neighbours + 1))

    raw_pairs = _similar_profiles(profiles, threshold, num_neighbours + 1, max_bucket)
    pairs = (
        raw_pairs.repartition("profile")
        .groupBy("profile", "partner")
        .agg(F.max("similarity").alias("similarity"))
    )
    candidates = (
        _top_n_per_key(
            pairs,
            "profile",
            [F.desc("similarity"), F.col("partner")],
            num_neighbours + 1,
        )
        .join(
            profiles.selectExpr(
                "profile AS partner", "explode(examples) AS neighbour_uuid"
            ),
            "partner",
        )
        .groupBy("profile")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(similarity, neighbour_uuid)), false) AS candidates"
            )
        )
        .join(profiles.select("profile", "digest"), "profile")
    )
    neighbours_sql = f"slice(filter(candidates, candidate -> candidate.neighbour_uuid != cust_uuid), 1, {num_neighbours})"
    nearest = salted_join(members, candidates, ["digest"]).selectExpr(
        "cust_uuid", f"inline({neighbours_sql})"
    )
    return nearest.select("cust_uuid", "neighbour_uuid", "similarity")


def _top_n_per_key(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """Return the top `n` rows per key. Spark also applies the limit before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def _build_profiles(members: DataFrame, max_examples: int) -> DataFrame:
    """Return each distinct tag set with a few customer ids (`examples`), its `size` and its tag `codes`, rarest first.

    Codes are negative, so concatenating them gives an unambiguous bucket key. `profile` is a numeric surrogate key for
    the longer `digest` with the same sort order, so tie-breaking does not depend on partitioning.
    """
    tag_counts = members.selectExpr("explode(tags) AS tag").groupBy("tag").count()
    top_tags_sql = sql_texts(
        row.tag for row in tag_counts.orderBy(F.desc("count"), "tag").take(_RANKED_TAGS)
    )
    ranks_sql = f"transform(tags, tag -> array_position({top_tags_sql}, tag))"
    codes_sql = f"zip_with(tags, {ranks_sql}, (tag, rank) -> IF(rank > 0, -rank, xxhash64(tag) | shiftleft(1L, 63)))"
    return (
        _top_n_per_key(members, "digest", [F.col("cust_uuid")], max_examples)
        .groupBy("digest", "tags")
        .agg(F.collect_list("cust_uuid").alias("examples"))
        .selectExpr(
            "digest",
            "examples",
            "size(tags) AS size",
            f"sort_array({codes_sql}) AS codes",
        )
        .orderBy("digest")
        .withColumn("profile", F.monotonically_increasing_id())
    )


def _similar_profiles(
    profiles: DataFrame, threshold: Fraction, kept: int, max_bucket: int
) -> DataFrame:
    """Return candidate pairs that include the `kept` nearest neighbours of each `profile`, starting with itself.

    Pairs may be duplicated. For the nearest neighbours, the maximum `similarity` across duplicates is exact.
    """
    max_skips_sql = f"CAST(size * {threshold.denominator - threshold.numerator}L DIV {threshold.denominator} AS int)"
    next_position = F.expr(
        f"explode(sequence(place + 1, least(shared + {max_skips_sql}, size - 1)))"
    )
    child_columns = {
        "bucket": F.expr("concat(codes[place], bucket)"),
        "shared": F.expr("shared + 1"),
    }
    size_limit = min(
        max_bucket, max(_SMALL_BUCKET_SIZE, int(profiles.count() * _HOT_BUCKET_SHARE))
    )

    root_bucket = profiles.selectExpr(
        "profile", "size", "codes", "'' AS bucket", "0 AS shared", "-1 AS place"
    )
    leaf_entries, hot_entries = [], [root_bucket]
    while True:
        entries = (
            hot_entries[-1]
            .filter("place + 1 < size")
            .withColumn("place", next_position)
            .withColumns(child_columns)
        )
        buckets = checkpoint_df(
            _plan_buckets(
                entries, F.expr(f"{max_skips_sql} - (place + 1 - shared)"), size_limit
            )
        )
        num_tiled, num_to_split = buckets.selectExpr(
            "count(tiles)", "count_if(tiles IS NULL)"
        ).first()
        leaf_entries.append(
            entries.join(
                broadcast_if_small(buckets.filter("tiles IS NOT NULL"), num_tiled),
                "bucket",
            )
        )
        if not num_to_split:
            break
        hot_buckets = broadcast_if_small(buckets.filter("tiles IS NULL"), num_to_split)
        hot_entries.append(
            checkpoint_df(entries.join(hot_buckets, "bucket", "left_semi"))
        )

    pairs = profiles.selectExpr("profile", "profile AS partner", "1D AS similarity")
    pairs = pairs.unionByName(
        _search_buckets(
            reduce(DataFrame.unionByName, leaf_entries), float(threshold), kept
        )
    )
    if len(hot_entries) == 1:
        return pairs
    return pairs.unionByName(
        _pair_with_shortest(
            reduce(DataFrame.unionByName, hot_entries[1:]), float(threshold), kept
        )
    )


def _plan_buckets(entries: DataFrame, skips_left: Column, max_bucket: int) -> DataFrame:
    """Return the number of `tiles` for each bucket with at least two profiles, or null if it should be split."""
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.avg(skips_left).alias("skips_left")
    )
    num_tiles = F.greatest(F.ceil(2 * F.col("count") / max_bucket), F.lit(2))
    num_branches = F.pow(F.lit(_BRANCHES_PER_SKIP), "skips_left")
    should_tile = (num_tiles == 2) | (num_branches > num_tiles * _BRANCHES_PER_TILE)
    return bucket_stats.filter("count > 1").select(
        "bucket", F.when(should_tile, num_tiles).alias("tiles")
    )


def _search_buckets(entries: DataFrame, threshold: float, kept: int) -> DataFrame:
    """Score pairs on their bucket key and suffix tags. A score is exact in the bucket of a pair's first shared tags."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("profile")
        suffixes = bucket["rest"].combine_chunks()
        sizes = bucket["size"].to_numpy()
        left, right, similarity = _nearest_profiles(
            suffixes, sizes, bucket["shared"][0].as_py(), threshold, kept
        )
        return pa.table(
            [bucket["profile"].take(left), bucket["profile"].take(right), similarity],
            _PAIR_COLUMNS,
        )

    # The search is expensive relative to the data size, so set the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(entries)
    buckets = (
        entries.selectExpr(
            "*",
            "pmod(xxhash64(profile), tiles) AS own",
            "explode(sequence(0, tiles - 1)) AS other",
        )
        .filter("own != other")
        .withColumn(
            "bucket",
            F.expr("concat_ws('/', bucket, least(own, other), greatest(own, other))"),
        )
        .selectExpr(
            "bucket",
            "profile",
            "size",
            "shared",
            "slice(codes, place + 2, size) AS rest",
        )
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
    )
    return buckets.applyInArrow(
        search_bucket, "profile bigint, partner bigint, similarity double"
    )


def _nearest_profiles(
    suffixes: pa.Array, sizes: np.ndarray, shared: int, threshold: float, kept: int
) -> _Pairs:
    """Return index pairs and similarities for each profile's `kept` nearest neighbours that meet the threshold.

    All profiles have `shared` tags in common and may overlap further in their `suffixes`. Ties go to the lower index.
    """
    if len(sizes) <= _UNSPLIT_IN_TASK:
        return _compare_in_blocks(suffixes, sizes, shared, threshold, kept)
    tags = suffixes.flatten().to_numpy()
    lengths = list_lengths(suffixes)
    ends = np.cumsum(lengths)
    skips_left = (shared + lengths - 0.999 * threshold * sizes).astype(np.int64)
    prefix_lengths = np.minimum(skips_left + 1, lengths)
    row_indices = np.repeat(np.arange(len(sizes)), prefix_lengths)
    positions = _expand_ranges(ends - lengths, prefix_lengths)
    counts = np.unique(tags[positions], return_counts=True)[1]
    if (counts**2).sum() > _PAIRS_AFTER_SPLIT * len(sizes) ** 2:
        return _compare_in_blocks(suffixes, sizes, shared, threshold, kept)

    results = [_pairs_from_shared_tags(sizes, shared, threshold, kept)]
    for branch in np.split(
        np.argsort(tags[positions], kind="stable"), np.cumsum(counts)
    ):
        if len(branch) > 1:
            rows = row_indices[branch]
            starts = positions[branch] + 1
            child_suffixes = to_lists(
                tags[_expand_ranges(starts, ends[rows] - starts)], ends[rows] - starts
            )
            left, right, similarity = _nearest_profiles(
                child_suffixes, sizes[rows], shared + 1, threshold, kept
            )
            results.append((rows[left], rows[right], similarity))
    return _top_k_pairs(results, kept)[0]


def _pairs_from_shared_tags(
    sizes: np.ndarray, shared: int, threshold: float, kept: int
) -> _Pairs:
    """Return the top pairs that meet the threshold on the `shared` tags alone; the shortest profiles score highest."""
    eligible = np.flatnonzero(shared / sizes >= threshold)
    shortest = eligible[np.argsort(sizes[eligible], kind="stable")[:kept]]
    similarity = shared / (sizes[eligible, None] + sizes[shortest] - shared)
    left, right = np.nonzero(similarity >= threshold)
    return eligible[left], shortest[right], similarity[left, right]


def _compare_in_blocks(
    suffixes: pa.Array, sizes: np.ndarray, shared: int, threshold: float, kept: int
) -> _Pairs:
    """Find the nearest profiles using blocked matrix multiplication, pruning candidates with a length filter."""
    # Prefilter with slightly relaxed, division-free bounds so that few pairs need an exact similarity.
    overlap_ratio = 0.999 * threshold / (1 + threshold)
    overlap_bounds = (sizes * overlap_ratio).astype(np.float32)
    max_candidate_size = np.floor(
        (shared + list_lengths(suffixes)) / overlap_ratio - sizes
    )

    def find_nearest(rows: np.ndarray) -> _Pairs:
        query_suffixes = suffixes.take(rows)
        tags = pc.unique(query_suffixes.flatten())
        query_matrix = incidence_matrix(query_suffixes, tags)
        query_bounds = overlap_bounds[rows, None] - shared
        candidates = np.flatnonzero(
            (sizes <= max_candidate_size[rows].max())
            & (max_candidate_size >= sizes[rows].min())
        )
        top_pairs, cutoffs = (rows[:0], rows[:0], np.empty(0)), np.full(
            len(rows), np.nextafter(threshold, 0)
        )
        for block in _split_into_blocks(candidates, _BLOCK_PARTNERS):
            suffix_overlap = (
                query_matrix @ incidence_matrix(suffixes.take(block), tags).T
            )
            left, right = np.divmod(
                np.flatnonzero(suffix_overlap >= query_bounds + overlap_bounds[block]),
                len(block),
            )
            overlap = suffix_overlap[left, right].astype(np.float64) + shared
            similarity = overlap / (sizes[rows[left]] + sizes[block[right]] - overlap)
            if (above_cutoff := similarity > cutoffs[left]).any():
                top_pairs, rank = _top_k_pairs(
                    [
                        top_pairs,
                        (
                            left[above_cutoff],
                            block[right[above_cutoff]],
                            similarity[above_cutoff],
                        ),
                    ],
                    kept,
                )
                full_rows, _, kth_similarity = (
                    column[rank == kept - 1] for column in top_pairs
                )
                cutoffs[full_rows] = kth_similarity
        return rows[top_pairs[0]], *top_pairs[1:]

    return _concat_pairs(
        [
            find_nearest(rows)
            for rows in _split_into_blocks(
                np.lexsort((max_candidate_size, sizes)), _BLOCK_PROFILES
            )
        ]
    )


def _split_into_blocks(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def _concat_pairs(parts: list[_Pairs]) -> _Pairs:
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _top_k_pairs(parts: list[_Pairs], kept: int) -> tuple[_Pairs, np.ndarray]:
    """Deduplicate pairs by maximum similarity and return the top `kept` per profile, with zero-based ranks."""
    left, right, similarity = _concat_pairs(parts)
    order = np.lexsort((right, -similarity, left))
    deduped_order = order[
        np.sort(np.unique((left << 32 | right)[order], return_index=True)[1])
    ]
    rank = np.arange(len(deduped_order)) - np.searchsorted(
        left[deduped_order], left[deduped_order]
    )
    top_indices = deduped_order[rank < kept]
    return (left[top_indices], right[top_indices], similarity[top_indices]), rank[
        rank < kept
    ]


def _pair_with_shortest(crowded: DataFrame, threshold: float, kept: int) -> DataFrame:
    eligible = crowded.filter(F.expr("shared / size") >= threshold).select(
        "bucket", "profile", "size", "shared"
    )
    shortest = _top_n_per_key(
        eligible, "bucket", [F.col("size"), F.col("profile")], kept
    )
    candidates = shortest.selectExpr(
        "bucket", "profile AS partner", "size AS partner_size"
    )
    return (
        salted_join(eligible, candidates, ["bucket"])
        .selectExpr(
            "profile",
            "partner",
            "shared / (size + partner_size - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )
