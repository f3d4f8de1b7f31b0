"""Scheduled job that processes a landing folder: merges new group uploads, then segments any new feed.

    features.csv or features.parquet    the latest feed delivery (a file or a folder), overwritten by the next one
    uploads/received=<microseconds>/    retained uploads for that timestamp: CSV sheets under their object names, or
                                        Parquet files of loaded rows; rename the folder into place once it is complete
    uploads/batches/                    retained batches of loaded rows from complete uploads: Parquet files or folders,
                                        also renamed into place; each upload's arrival time is its `received_at`

Each file adds listing and read overhead, so sources with thousands of uploads should send them in batches.

The job never modifies the landing folder. The store tracks the merged uploads and the segmented feed version, recording
each with the final write of its step, so a run can be interrupted and safely rerun at any point.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators.attribution import SheetLocation
from tagloom.operators.deliveries import RunTime, list_deliveries
from tagloom.operators.group_edits import UPLOAD_KEY
from tagloom.plans import daily, group_sync
from tagloom.scaling.bounded import broadcast_if_small
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.files import Folder
from tagloom.sources.store import Store

FEED_NAMES = ("features.csv", "features.parquet")

_UPLOADS = "uploads"
_BATCHES = f"{_UPLOADS}/batches"
_PARTITION_PREFIX = "received="


@dataclass(frozen=True)
class ScheduledRun:
    """Result of a scheduled run: the group sync report and whether a new feed was processed."""

    sync: group_sync.SyncReport
    feed_taken: bool

    @property
    def uploads_taken(self) -> int:
        """Number of new uploads processed, including rejected ones."""
        return self.sync.accepted_uploads + self.sync.refused_uploads


def process_new_files(
    store: Store,
    landing_path: str,
    rules: DataFrame,
    events: DataFrame,
    run_time: datetime,
    location: SheetLocation = SheetLocation(),
) -> ScheduledRun:
    """Ingest unprocessed files that arrived at or before `run_time`, using `run_time` as the feed's timestamp."""
    folder = Folder(store.spark, landing_path)
    cutoff = RunTime.of(run_time)
    upload_dfs = _load_new_uploads(store, folder, cutoff)
    sync_report = group_sync.SyncReport()
    if upload_dfs:
        sync_report = group_sync.sync_groups(
            store, reduce(DataFrame.unionByName, upload_dfs), events, location
        )

    feeds = [
        (max(file.modified for file in files), name)
        for name in FEED_NAMES
        if (files := folder.files(name))
    ]
    if eligible_feeds := [feed for feed in feeds if feed[0] <= cutoff.micros]:
        feed_path = f"{folder.path}/{max(eligible_feeds)[1]}"
        return ScheduledRun(
            sync_report,
            daily.run_daily(
                store, feed_path, rules, store.marketing_groups.read(), run_time
            ),
        )
    return ScheduledRun(sync_report, False)


def land_uploads(uploads: DataFrame, landing_path: str) -> None:
    """Append the rows of complete uploads to the landing folder as one batch. Do not call while the job is running."""
    uploads.write.mode("append").parquet(f"{landing_path}/{_BATCHES}")


def _load_new_uploads(
    store: Store, landing: Folder, cutoff: RunTime
) -> list[DataFrame]:
    return _load_new_batched_uploads(
        store, landing, cutoff
    ) + _load_new_individual_uploads(store, landing, cutoff)


def _load_new_batched_uploads(
    store: Store, landing: Folder, cutoff: RunTime
) -> list[DataFrame]:
    if not landing.exists(_BATCHES):
        return []
    reader = store.spark.read.schema(schemas.GROUP_UPLOADS).option(
        "recursiveFileLookup", True
    )
    uploads = (
        reader.parquet(f"{landing.path}/{_BATCHES}")
        .filter(F.col("received_at") <= cutoff.instant)
        .drop("line_no")
    )
    # Anti-join on the keys alone to avoid shuffling the full rows of already processed uploads.
    join_key = F.struct(*UPLOAD_KEY)
    processed_keys = group_sync.read_processed_uploads(store).select(
        join_key.alias("upload")
    )
    new_keys = checkpoint_df(
        uploads.select(join_key.alias("upload"))
        .distinct()
        .join(processed_keys, "upload", "left_anti")
    )
    count = new_keys.count()
    return (
        [
            uploads.join(
                broadcast_if_small(new_keys, count),
                join_key == F.col("upload"),
                "left_semi",
            )
        ]
        if count
        else []
    )


def _load_new_individual_uploads(
    store: Store, landing: Folder, cutoff: RunTime
) -> list[DataFrame]:
    names = (
        name for name in landing.names(_UPLOADS) if name.startswith(_PARTITION_PREFIX)
    )
    partitions = {
        RunTime(int(name.removeprefix(_PARTITION_PREFIX))): f"{_UPLOADS}/{name}"
        for name in names
    }
    if not partitions:
        return []
    new_timestamps = partitions.keys() - set(
        list_deliveries(group_sync.read_processed_uploads(store))
    )
    upload_dfs, parquet_paths = [], []
    for received_at in sorted(
        timestamp for timestamp in new_timestamps if timestamp <= cutoff
    ):
        for file in landing.files(partitions[received_at]):
            if file.name.endswith(".parquet"):
                parquet_paths.append(file.path)
            else:
                upload_dfs.append(
                    group_sync.load_sheet(
                        store.spark, file.path, file.name, received_at.instant
                    )
                )
    if parquet_paths:
        upload_dfs.append(
            store.spark.read.schema(schemas.GROUP_UPLOADS)
            .parquet(*parquet_paths)
            .drop("line_no")
        )
    return upload_dfs
