"""Shared streaming sinks: a foreachBatch writer and tables that are idempotent under micro-batch replay."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.business_time import business_day, time_bucket_start
from tagloom.scaling.bounded import broadcast_if_small, list_periods
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.files import Folder
from tagloom.sources.store import Store
from tagloom.sources.table import Table, parse_partition_value


def create_batch_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls `write_batch` on each micro-batch and checkpoints to the store, next to its tables."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", store.path(f"_streams/{name}"))


@dataclass(frozen=True)
class Archive:
    """Parquet archive of a stream's distinct rows, partitioned by `period`. All are retained, as any may be needed later.

    Each micro-batch reads only its own partitions and appends only new rows. Rows are tagged with their batch id, so a
    replay ignores rows written by its first attempt; the resulting duplicates are harmless.
    """

    store: Store
    name: str

    def add(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Append rows not seen in earlier batches. Return them and the existing rows of the batch's partitions."""
        distinct_df = checkpoint_df(batch_df.distinct())
        with_batch_id_df = distinct_df.withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        folder = Folder(batch_df.sparkSession, self.store.path(self.name))
        periods = set(list_periods(distinct_df, "period"))
        paths = [
            f"{folder.path}/{name}"
            for name in folder.names()
            if parse_partition_value(name) in periods
        ]
        new_df, existing_df = distinct_df, distinct_df.limit(0)
        if paths:
            archived_df = (
                batch_df.sparkSession.read.schema(with_batch_id_df.schema)
                .option("basePath", folder.path)
                .parquet(*paths)
            )
            existing_df = (
                archived_df.filter(F.col("batch_id") < batch_id)
                .fillna("", ["period"])
                .select(*batch_df.columns)
            )
            join_condition = [
                distinct_df[column].eqNullSafe(existing_df[column])
                for column in batch_df.columns
            ]
            new_df = checkpoint_df(
                distinct_df.join(existing_df, join_condition, "left_anti")
            )
        output_df = new_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint(
            "rebalance", "period"
        )
        output_df.write.mode("append").partitionBy("period").parquet(folder.path)
        return new_df, existing_df

    def add_and_gather(
        self, batch_df: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Archive the batch and return the full history of the `keys` that received new rows.

        Recomputing from this history joins streams with unbounded lateness, which Spark's outer joins do not support.
        """
        new_df, existing_df = self.add(batch_df, batch_id)
        changed_keys_df = broadcast_if_small(
            new_df.select(*keys).distinct(), new_df.count()
        )
        return new_df.unionByName(
            existing_df.join(changed_keys_df, list(keys), "left_semi")
        )


def explode_time_slots(
    df: DataFrame,
    width_micros: int,
    start: Column | str,
    end: Column | str | None = None,
) -> DataFrame:
    """Explode each row into one per `slot` of `width_micros` from `start` to `end`; `period` is the slot's business day."""
    slot_bounds = (
        time_bucket_start(timestamp, width_micros)
        for timestamp in (start, start if end is None else end)
    )
    exploded_df = df.withColumn(
        "slot", F.explode(F.sequence(*slot_bounds, F.lit(width_micros)))
    )
    return exploded_df.withColumn("period", business_day(F.timestamp_micros("slot")))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table where each micro-batch appends only its changes; `fold` merges any set of changes into current rows.

    Once a tier has `max_parts` parts, they are compacted into one part of the next tier. Each row is therefore
    rewritten only a logarithmic number of times, and a batch's cost scales with its changes, not the table size.
    """

    table: Table
    fold: Callable[[DataFrame], DataFrame]
    max_parts: int = 24

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, overwriting any earlier attempt at the same batch."""
        part_name = f"0-{batch_id}"
        for tier in count():
            tier_parts = [
                part
                for part in self.table.parts()
                if part.startswith(f"{tier}-") and part != part_name
            ]
            if len(tier_parts) < self.max_parts:
                break
            self.table.append(
                self.fold(self.table.read(tier_parts)),
                f"{tier + 1}-{batch_id}",
                replacing=tier_parts,
            )
        self.table.append(changes_df, part_name)

    def read(self) -> DataFrame:
        """Merge all parts and return the current rows."""
        return self.fold(self.table.read())
