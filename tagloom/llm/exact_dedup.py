"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash select a directory slot, which maps to a bucket. Each bucket covers one hash range
and is built by a single task, which compares texts byte for byte and resolves hash collisions by chaining.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.corpus import documents
from tagloom.scaling.bounded import create_local_df
from tagloom.scaling.scratch import new_scratch_dir, stored
from tagloom.scaling.skew import salted_join

# Maximum global depth, which caps the directory at 8 MB. Buckets that are still oversized grow and spill instead.
MAX_DEPTH = 20

# Per-row memory overhead in a bucket's task, excluding the text.
_ROW_BYTES = 64
# Maximum number of hot keys to pre-aggregate before the shuffle. Bounds the size of the hot key broadcast.
_MAX_HEAVY_KEYS = 100_000
# Number of future directory doublings covered by each aggregation of bytes per hash prefix.
_LOOK_AHEAD = 10


@dataclass(frozen=True)
class Directory:
    """Maps each of the 2 ** `depth` hash prefixes to a bucket. Buckets are numbered in hash range order."""

    slots: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading hash bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def ranges(self) -> list[range]:
        """Return the slot range of each bucket."""
        starts = [
            slot
            for slot, bucket in enumerate(self.slots)
            if not slot or bucket != self.slots[slot - 1]
        ]
        return [
            range(start, end)
            for start, end in zip(starts, [*starts[1:], len(self.slots)], strict=True)
        ]

    def split(self, oversized: set[int]) -> "Directory":
        """Split each oversized bucket in two, doubling the directory first if any of them has only one slot."""
        ranges = self.ranges()
        factor = 2 if any(len(ranges[bucket]) == 1 for bucket in oversized) else 1
        widths = []
        for bucket, slots in enumerate(ranges):
            widths += (
                [len(slots) * factor // 2] * 2
                if bucket in oversized
                else [len(slots) * factor]
            )
        return Directory(
            tuple(bucket for bucket, width in enumerate(widths) for _ in range(width))
        )


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored as three Parquet tables in a shared folder.

    - `directory`: `slot`, `bucket` and the bucket's `local_depth`.
    - `buckets`: one entry per distinct text, sorted by `key` and position in the collision `chain`. Each entry points
      to the first document with that text, `keep_id`, and stores the text only if its key has a collision.
    - `keys`: the hash `key` of every `doc_id`.
    """

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read one of the three index tables."""
        return self.spark.read.parquet(f"{self.folder}/{table}")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, the common case."""
    return F.regexp_replace(text, r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))", " ")


def find_exact_copies(
    docs: DataFrame,
    folder: str | None = None,
    bucket_bytes: int = 32 << 20,
    key_bits: int = 64,
) -> DataFrame:
    """Find exact duplicates by building a hash index in a new `folder`, and return one row per document.

    Texts are compared after whitespace normalization. Output columns: `doc_id`, `keep_id` (the smallest id with the
    same text), `group_size`, `kept` and `text_sha256` (of the normalized text). Each task receives at most roughly
    `bucket_bytes` of text. Lowering `key_bits` lengthens the collision chains but never changes the result.

    Null and empty texts are treated as equal. Rows with a null id are dropped, rows with the same id count as one
    document, and other columns are ignored. An empty corpus returns no rows.
    """
    spark = docs.sparkSession
    texts_df = documents(docs).withColumn("text", normalize_whitespace("text"))
    hashed_df = texts_df.withColumn(
        "key", F.xxhash64("text").bitwiseAND(-1 << (64 - key_bits))
    )
    index = HashIndex(spark, folder or new_scratch_dir(spark, "hash-index"))
    _build_index(index, hashed_df, bucket_bytes)

    entries_df = index.read("buckets")
    output_cols = [
        "doc_id",
        "keep_id",
        "group_size",
        F.expr("doc_id = keep_id AS kept"),
        "text_sha256",
    ]
    # The index build already compared all texts per key, so keys without collisions can be joined on the key alone.
    matched_df = salted_join(
        index.read("keys"), entries_df.filter("text IS NULL"), ["key"]
    ).select(*output_cols)
    collisions_df = entries_df.filter("text IS NOT NULL")
    if collisions_df.isEmpty():
        return matched_df
    return matched_df.unionByName(
        salted_join(hashed_df, collisions_df, ["key", "text"]).select(*output_cols)
    )


def _build_index(index: HashIndex, hashed_df: DataFrame, bucket_bytes: int) -> None:
    sizes_df = hashed_df.select(
        "doc_id",
        "key",
        (F.octet_length("text").cast("bigint") + _ROW_BYTES).alias("bytes"),
    )
    keys_df = stored(sizes_df, f"{index.folder}/keys")
    stats_df = keys_df.groupBy("key").agg(
        F.sum("bytes").alias("all_copies"), F.max("bytes").alias("one_copy")
    )
    dup_bytes = F.col("all_copies") - F.col("one_copy")
    top_keys_df = (
        stats_df.filter(dup_bytes > bucket_bytes // 32)
        .orderBy(dup_bytes.desc(), "key")
        .limit(_MAX_HEAVY_KEYS)
    )
    hot_loads_df = stored(top_keys_df.select("key", F.col("one_copy").alias("bytes")))
    hot_keys_df = F.broadcast(hot_loads_df.select("key"))

    loads_df = (
        keys_df.join(hot_keys_df, "key", "left_anti")
        .select("key", "bytes")
        .unionByName(hot_loads_df)
    )
    directory = _grow_directory(loads_df, bucket_bytes)
    ranges = directory.ranges()
    rows = [
        (slot, bucket, directory.depth + 1 - len(ranges[bucket]).bit_length())
        for slot, bucket in enumerate(directory.slots)
    ]
    directory_df = create_local_df(
        index.spark, rows, "slot int, bucket int, local_depth int"
    ).coalesce(1)
    slots_df = F.broadcast(
        stored(directory_df, f"{index.folder}/directory").select("slot", "bucket")
    )

    agg_exprs = [
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    ]
    records_df = hashed_df.selectExpr(
        "key", "text", "doc_id AS keep_id", "1L AS group_size"
    )
    if not hot_loads_df.isEmpty():
        preaggregated_df = (
            records_df.join(hot_keys_df, "key", "left_semi")
            .groupBy("key", "text")
            .agg(*agg_exprs)
        )
        records_df = records_df.join(hot_keys_df, "key", "left_anti").unionByName(
            preaggregated_df
        )
    bucketed_df = (
        records_df.withColumn("slot", _hash_prefix(directory.depth))
        .join(slots_df, "slot")
        .repartitionById(len(ranges), "bucket")
    )
    chain_window = Window.partitionBy("bucket", "key").orderBy("keep_id")
    has_collision = F.count("*").over(chain_window.rowsBetween(-1, 1)) > 1
    entries_df = bucketed_df.groupBy("bucket", "key", "text").agg(*agg_exprs)
    entries_df.select(
        "bucket",
        "key",
        (F.row_number().over(chain_window) - 1).alias("chain"),
        "keep_id",
        "group_size",
        F.sha2("text", 256).alias("text_sha256"),
        F.when(has_collision, F.col("text")).alias("text"),
    ).write.parquet(f"{index.folder}/buckets")


def _grow_directory(loads_df: DataFrame, bucket_bytes: int) -> Directory:
    """Split buckets that exceed `bucket_bytes`, up to `MAX_DEPTH`, based on the total bytes per hash prefix.

    Each row's size is capped at `bucket_bytes`, since splitting cannot make a single text smaller.
    """
    total_bytes = F.sum(F.least("bytes", F.lit(bucket_bytes)))
    directory, histogram_depth, cumulative_bytes = Directory(), -1, []
    while True:
        if directory.depth > histogram_depth:
            histogram_depth = min(directory.depth + _LOOK_AHEAD, MAX_DEPTH)
            histogram = dict(
                loads_df.groupBy(_hash_prefix(histogram_depth))
                .agg(total_bytes)
                .collect()
            )
            cumulative_bytes = [
                0,
                *accumulate(
                    histogram.get(prefix, 0) for prefix in range(1 << histogram_depth)
                ),
            ]
        shift = histogram_depth - directory.depth
        oversized = {
            bucket
            for bucket, slots in enumerate(directory.ranges())
            if cumulative_bytes[slots.stop << shift]
            - cumulative_bytes[slots.start << shift]
            > bucket_bytes
            and (len(slots) > 1 or directory.depth < MAX_DEPTH)
        }
        if not oversized:
            return directory
        directory = directory.split(oversized)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright(
        F.shiftrightunsigned("key", 64 - MAX_DEPTH), MAX_DEPTH - depth
    ).cast("int")
