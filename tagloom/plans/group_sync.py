"""Merge uploaded group sheets into the stored catalogue, with an audit trail of every changed cell and its author.

A sync writes its audit rows and upload reports under its sequence number, then writes the catalogue with that number in
its metadata. Only that final write commits the sync: an interrupted sync is rerun and overwrites its own rows.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom import schemas
from tagloom.functions.business_time import business_minute
from tagloom.operators import group_edits
from tagloom.operators.attribution import (
    SheetLocation,
    attribute_uploads,
    filter_upload_events,
)
from tagloom.operators.deliveries import RunTime
from tagloom.operators.group_edits import GROUP, UPLOAD_KEY
from tagloom.scaling.ordered import with_range_buckets
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.files import Folder
from tagloom.sources.sheets import read_group_upload
from tagloom.sources.store import Store
from tagloom.sources.table import stage_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Summary counts for a sync. The store's `upload_reports` table has the per-upload breakdown."""

    accepted_uploads: int = 0
    refused_uploads: int = 0
    changed_cells: int = 0
    changed_groups: int = 0


def load_sheet(
    spark: SparkSession,
    path: str,
    object_name: str,
    received_at: datetime | None = None,
) -> DataFrame:
    """Load a six-column CSV sheet with a header as a single upload.

    `received_at` defaults to the file's modification time, so a retry is treated as the same upload.
    """
    df = read_group_upload(spark, path)
    if received_at is None:
        received_at = RunTime(
            max((file.modified for file in Folder(spark, path).files()), default=0)
        ).instant
    return df.withColumns(
        {
            "object_name": F.lit(object_name),
            "received_at": F.lit(RunTime.of(received_at).instant),
        }
    )


def build_audit_trail(
    changes: DataFrame, events: DataFrame, location: SheetLocation = SheetLocation()
) -> DataFrame:
    """Build change log rows by joining each changed cell to its upload's business minute and author."""
    authors = attribute_uploads(changes, filter_upload_events(events, location)).drop(
        "logged_at"
    )
    audit_trail = changes.join(
        authors.withColumn("create_datetime", business_minute("received_at")),
        UPLOAD_KEY,
    )
    return audit_trail.select(StructType.fromDDL(schemas.GROUP_CHANGE_LOG).names)


def read_processed_uploads(store: Store) -> DataFrame:
    """Read the reports for all uploads processed by committed syncs."""
    sync_count = store.marketing_groups.notes().get("syncs", 0)
    return store.upload_reports.read(
        str(sync_number) for sync_number in range(1, sync_count + 1)
    )


def sync_groups(
    store: Store,
    uploads: DataFrame,
    events: DataFrame,
    location: SheetLocation = SheetLocation(),
) -> SyncReport:
    """Apply unprocessed uploads in timestamp order. Rejections are logged before any write.

    The store tracks the latest upload for each cell. A late-arriving upload changes only cells that no newer upload has
    set, so the resulting catalogue does not depend on how uploads are batched into syncs.
    """
    catalogue = store.marketing_groups
    cell_history = store.table("newest_uploaded_cells")
    groups = catalogue.read()
    sync_number = catalogue.notes().get("syncs", 0) + 1
    partition = str(sync_number)
    prev_partition = str(sync_number - 1)
    if sync_number > 1:
        uploads = uploads.join(read_processed_uploads(store), UPLOAD_KEY, "left_anti")

    validated = checkpoint_df(group_edits.validate_uploads(uploads, groups))
    accepted_count, rejected_count = validated.selectExpr(
        "count_if(accepted)", "count_if(NOT accepted)"
    ).first()
    if rejected_count:
        logger.warning(
            "Refusing %d uploads for repeated ids; %s will name them.",
            rejected_count,
            store.upload_reports.path,
        )
    elif not accepted_count:
        return SyncReport()

    edits = group_edits.get_accepted_edits(
        uploads, groups, validated.filter("NOT accepted")
    )
    prev_versions = (
        cell_history.read([prev_partition])
        if prev_partition in cell_history.parts()
        else None
    )
    if prev_versions is not None:
        edits = group_edits.reset_superseded_cells(edits, groups, prev_versions)
    edits = with_range_buckets(edits, [GROUP], UPLOAD_KEY)
    cell_versions = group_edits.with_cell_versions(edits, groups)
    if prev_versions is not None:
        cell_versions = cell_versions.unionByName(
            prev_versions, allowMissingColumns=True
        )
    changes = checkpoint_df(group_edits.changed_cells(groups, edits))
    staged_reports, staged_log, staged_cells, staged_catalogue = stage_concurrently(
        (store.upload_reports, group_edits.upload_reports(validated, changes)),
        (store.group_change_log, build_audit_trail(changes, events, location)),
        (cell_history, group_edits.newest_cells(cell_versions)),
        (catalogue, group_edits.merge_edits(groups, edits)),
    )
    store.upload_reports.append(staged_reports, partition)
    store.group_change_log.append(staged_log, partition)
    cell_history.append(
        staged_cells, partition, replacing=set(cell_history.parts()) - {prev_partition}
    )
    catalogue.replace(staged_catalogue, notes={"syncs": sync_number})

    report = SyncReport(
        accepted_count, rejected_count, *group_edits.count_changes(changes).first()
    )
    logger.info("Merged uploads into %s: %s", catalogue.path, report)
    return report
