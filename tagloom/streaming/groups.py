"""Group sheet streaming jobs: the merged catalogue, upload attribution, and editor sessions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.functions.business_time import (
    HOUR,
    MINUTE,
    business_day,
    add_micros,
    time_bucket_start,
)
from tagloom.operators import attribution, group_edits
from tagloom.operators.attribution import SheetLocation
from tagloom.operators.group_edits import GROUP, UPLOAD_KEY
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.store import Store
from tagloom.sources.table import Table
from tagloom.streaming.sinks import (
    Archive,
    MergeOnReadTable,
    create_batch_writer,
    explode_time_slots,
)


@dataclass(frozen=True)
class LiveCatalogue:
    """Merge uploads into the catalogue, producing the same result regardless of arrival order.

    Each upload must arrive in a single micro-batch. The job tracks which upload last set each cell, so a late upload
    cannot overwrite a newer one.
    """

    store: Store
    groups: DataFrame

    def writer(self, uploads: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream of sheet rows."""
        return create_batch_writer(uploads, self.store, "live_catalogue", self.add)

    def read(self) -> DataFrame:
        """Return the published catalogue, with each group's `last_upload_at`."""
        return self.store.table("live_catalogue").read()

    def quarantine(self) -> Table:
        """Return the table of rows from rejected uploads."""
        return self.store.table("refused_uploads")

    def add(self, uploads: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        rejected_uploads = group_edits.refused_uploads(uploads)
        self.quarantine().append(
            uploads.join(rejected_uploads, UPLOAD_KEY, "left_semi"), str(batch_id)
        )

        cells_table = self.store.table("newest_cells")
        versioned_edits = group_edits.with_cell_versions(
            group_edits.get_accepted_edits(uploads, self.groups, rejected_uploads),
            self.groups,
        )
        cells_table.replace(
            group_edits.newest_cells(
                cells_table.read().unionByName(versioned_edits)
                if cells_table.exists()
                else versioned_edits
            )
        )

        latest_cells = cells_table.read()
        merged_df = group_edits.apply_latest_cells(self.groups, latest_cells)
        self.store.table("live_catalogue").replace(
            merged_df.join(latest_cells.select(GROUP, "last_upload_at"), GROUP, "left")
        )


@dataclass(frozen=True)
class UploadAttribution:
    """Attribute each upload to an author, if the access log shows one within the preceding `max_age` microseconds.

    Each micro-batch recomputes only the affected objects and time slots. Slots are `max_age` long, so that value must
    not change for a given store.
    """

    store: Store
    location: SheetLocation = SheetLocation()
    max_age: int = HOUR

    def writer(self, uploads: DataFrame, events: DataFrame) -> DataStreamWriter:
        """Create a writer for the sheet row and access-log streams. Either stream may lag the other."""
        create_events = attribution.filter_upload_events(events, self.location).drop(
            "entry_id"
        )
        event_slots = explode_time_slots(
            create_events,
            self.max_age,
            "logged_at",
            add_micros("logged_at", self.max_age),
        )
        upload_slots = explode_time_slots(
            uploads.select(*UPLOAD_KEY), self.max_age, "received_at"
        )
        stream_df = upload_slots.unionByName(event_slots, allowMissingColumns=True)
        return create_batch_writer(stream_df, self.store, "upload_authors", self._add)

    def read(self) -> DataFrame:
        """Return `object_name`, `received_at`, `executor` and the `attributed` flag."""
        return (
            self._table()
            .read()
            .withColumn("attributed", F.col("logged_at").isNotNull())
            .drop("logged_at")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = Archive(self.store, "upload_evidence").add_and_gather(
            batch_df, batch_id, ["object_name", "slot"]
        )
        uploads = affected_df.filter("received_at IS NOT NULL")
        self._table().add(
            attribution.attribute_uploads(uploads, affected_df, self.max_age), batch_id
        )

    def _table(self) -> MergeOnReadTable:
        def get_latest_attributions(df: DataFrame) -> DataFrame:
            window = Window.partitionBy(*UPLOAD_KEY).orderBy(
                F.desc("logged_at"), "executor"
            )
            return (
                df.withColumn("place", F.row_number().over(window))
                .filter("place = 1")
                .drop("place")
            )

        schema = "object_name string, received_at timestamp, executor string, logged_at timestamp"
        return MergeOnReadTable(
            self.store.table("upload_authors", schema), get_latest_attributions
        )


@dataclass(frozen=True)
class EditorSessions:
    """Sessionize each account's sheet activity. A session ends after more than `gap` microseconds of inactivity.

    New entries are pre-aggregated to one interval per account and time slot of length `gap`, so even a bot account
    produces few rows. The intervals are then merged with the stored sessions recent enough to be affected.
    """

    store: Store
    location: SheetLocation = SheetLocation()
    gap: int = 30 * MINUTE

    def writer(self, events: DataFrame) -> DataStreamWriter:
        """Create a writer for a stream of access-log entries."""
        entries = events.filter(
            F.col(attribution.BUCKET_FIELD) == self.location.bucket
        ).select(
            "entry_id",
            "logged_at",
            F.col(attribution.AUTHOR_FIELD).alias("executor"),
            (F.col(attribution.METHOD_FIELD) == attribution.CREATE_METHOD).alias(
                "is_creation"
            ),
            business_day("logged_at").alias("period"),
        )
        return create_batch_writer(
            entries.filter("executor != ''"), self.store, "editor_sessions", self.add
        )

    def read(self) -> DataFrame:
        """Return `executor`, `started_at`, `ended_at`, and the `entries` and `creations` counts per session."""
        return self._table().read().drop("day")

    def add(self, entries: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        new_entries, _ = Archive(self.store, "seen_entries").add(entries, batch_id)
        intervals = checkpoint_df(
            new_entries.groupBy(
                "executor", time_bucket_start("logged_at", self.gap).alias("slot")
            )
            .agg(
                F.min("logged_at").alias("started_at"),
                F.max("logged_at").alias("ended_at"),
                F.count("*").alias("entries"),
                F.count_if("is_creation").alias("creations"),
            )
            .drop("slot")
        )
        table = self._table()
        first_day = intervals.select(
            business_day(add_micros(F.min("started_at"), -self.gap))
        ).first()[0]
        if first_day is None or batch_id <= table.notes().get("batch_id", -1):
            return
        affected_days = [day for day in table.parts() if day >= first_day]
        sessions = self._merge(
            table.read(affected_days).drop("day").unionByName(intervals)
        )
        table.replace_partitions(
            sessions.withColumn("day", business_day("ended_at")),
            affected_days,
            {"batch_id": batch_id},
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        window = Window.partitionBy("executor").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", F.col("started_at") > add_micros(prev_max_end, self.gap)
            )
            .withColumn("session", F.count_if("after_pause").over(window))
            .groupBy("executor", "session")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("entries").alias("entries"),
                F.sum("creations").alias("creations"),
            )
        )

    def _table(self) -> Table:
        schema = "executor string, started_at timestamp, ended_at timestamp, entries bigint, creations bigint, day string"
        return self.store.table("editor_sessions", schema, "day")
