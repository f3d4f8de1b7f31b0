"""Write shuffled training shards using a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass assigns documents to buckets by a seeded hash. The second shuffles each bucket with Fisher-Yates and
writes it. The concatenated buckets form a uniformly random permutation of the corpus, which is split into equal shards.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_name
from tagloom.llm.corpus import deduplicate_by_id
from tagloom.scaling.bounded import create_local_df
from tagloom.scaling.scratch import new_scratch_dir
from tagloom.scaling.skew import get_shuffle_partitions

# One row count per write task is collected to the driver and broadcast, so this limit bounds both.
_MAX_TASKS = 1_000_000


def write_shards(
    docs: DataFrame,
    num_shards: int,
    output_dir: str | None = None,
    seed: int = 0,
    bucket_rows: int = 512,
    task_bytes: int = 128 << 20,
) -> DataFrame:
    """Write the corpus in random order to `<output_dir>/shard=<n>`, a new directory, and return the written data.

    All columns are preserved. `shard` and `slot` (consecutive from 0 within each shard) are added, replacing existing
    columns with those names. Shard row counts differ by at most one. The order depends only on the ids, `seed` and
    `bucket_rows`, so a retried task writes the same rows. Each task writes consecutive buckets totalling about
    `task_bytes` of text.

    Null, empty and long texts are written unchanged. Rows with a null id are dropped, rows with the same id are treated
    as one document, and an empty corpus writes no shards.
    """
    if num_shards < 1:
        raise ValueError("Need at least one shard.")
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_dir(spark, "shards")
    docs = deduplicate_by_id(docs.drop("shard", "slot"))
    total_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_buckets = max(math.ceil(total_rows / bucket_rows), 1)
    num_tasks = min(
        max(math.ceil((total_bytes or 0) / task_bytes), get_shuffle_partitions(docs)),
        num_buckets,
        _MAX_TASKS,
    )

    bucketed = docs.select(
        "doc_id",
        F.struct(*map(sql_name, docs.columns)).alias("document"),
        F.pmod(
            F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(seed)), F.lit(num_buckets)
        ).alias("bucket"),
    ).withColumn("task", F.expr(f"CAST(bucket * {num_tasks} DIV {num_buckets} AS int)"))
    counts = dict(bucketed.groupBy("task").count().collect())
    offsets = zip(
        range(num_tasks),
        accumulate((counts.get(task, 0) for task in range(num_tasks)), initial=0),
    )
    offsets_df = F.broadcast(
        create_local_df(spark, offsets, "task int, rows_before bigint")
    )

    bucket_window = Window.partitionBy("task", "bucket").orderBy("doc_id")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    task_window = Window.partitionBy("task").orderBy("bucket", "place")
    sharded = (
        bucketed.join(offsets_df, "task")
        .repartitionById(num_tasks, "task")
        .withColumns(
            {
                "arrival": F.row_number().over(bucket_window) - 1,
                "held": F.count("*").over(full_bucket_window),
            }
        )
        .withColumn(
            "place",
            fisher_yates_position(
                F.col("arrival"), F.col("held"), F.xxhash64(F.lit(seed), "bucket")
            ),
        )
        .withColumn(
            "position", F.col("rows_before") + F.row_number().over(task_window) - 1
        )
        .withColumn(
            "shard",
            F.expr(f"CAST(position * {num_shards} DIV {max(total_rows, 1)} AS int)"),
        )
        .withColumn(
            "slot",
            F.expr(
                f"position - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
        .select("document.*", "slot", "shard")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return spark.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates_position(index: Column, num_items: Column, seed: Column) -> Column:
    """Return the zero-based position of the item at `index` after a Fisher-Yates shuffle of `num_items` items.

    Step i swaps position i with a random position from 0 to i. Swap targets are derived by hashing the `seed`, so each
    row can track its own position through the swaps without copying an array.
    """

    def get_swap_target(step: Column) -> Column:
        return F.pmod(F.xxhash64(seed, step), step + 1)

    def apply_swap(pos: Column, step: Column) -> Column:
        return (
            F.when(pos == step, get_swap_target(step))
            .when(pos == get_swap_target(step), step)
            .otherwise(pos)
        )

    start = index.cast("bigint")
    return F.aggregate(
        F.sequence(start, num_items.cast("bigint") - 1), start, apply_swap
    )
