"""Queries for uploaded group sheets: author attribution, change detection and catalogue merges."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.business_time import with_business_time
from tagloom.operators import attribution, cells, group_edits
from tagloom.plans import group_sync
from tagloom.queries.common import stringify_arrays
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store

_SHEET_ROW_KEY = ["object_name", "received_at", "line_no"]


def _load_edits(dataset: Dataset) -> DataFrame:
    return group_edits.get_bucketed_edits(
        dataset.group_uploads, dataset.marketing_groups
    )


def _build_synced_store(dataset: Dataset) -> Store:
    store = Store.scratch(dataset, "marketing_groups")
    group_sync.sync_groups(store, dataset.group_uploads, dataset.upload_events)
    return store


def parse_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploads with parsed tag lists and explode them into one row per tag, with its position."""
    dataset = Dataset(spark, data_dir)
    staging_table = Store.scratch(dataset).table("parsed_uploads")
    staging_table.replace(group_edits.parse_tag_lists(dataset.group_uploads))
    exploded_df = staging_table.read().selectExpr(
        *_SHEET_ROW_KEY, "group_uuid", "posexplode(tags) AS (place, tag)"
    )
    return exploded_df.selectExpr(
        *_SHEET_ROW_KEY, "group_uuid", "place + 1L AS entry_no", "tag"
    )


def filter_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract group sheet creation events from the access log, with their author and business time."""
    creation_events_df = attribution.filter_upload_events(
        Dataset(spark, data_dir).upload_events
    )
    return with_business_time(creation_events_df.distinct(), "logged_at")


def attribute_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each upload's author in the access log as of the time the upload was received."""
    dataset = Dataset(spark, data_dir)
    return attribution.attribute_uploads(
        dataset.group_uploads, attribution.filter_upload_events(dataset.upload_events)
    )


def changed_group_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each sheet row against the stored catalogue and list the columns it would change."""
    dataset = Dataset(spark, data_dir)
    changed_df = cells.find_changed_rows(
        dataset.marketing_groups,
        group_edits.parse_tag_lists(dataset.group_uploads),
        "group_uuid",
    )
    return stringify_arrays(
        changed_df.selectExpr(
            *_SHEET_ROW_KEY, "group_uuid", "changes.column_name AS changed_columns"
        )
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each sheet row against the stored catalogue and return each changed cell's old and new values."""
    dataset = Dataset(spark, data_dir)
    uploads_df = group_edits.parse_tag_lists(dataset.group_uploads)
    return cells.build_change_log(
        dataset.marketing_groups, uploads_df, "group_uuid", keep=_SHEET_ROW_KEY
    )


def sync_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads with validation and audit logging, and return the updated catalogue."""
    return stringify_arrays(
        _build_synced_store(Dataset(spark, data_dir)).marketing_groups.read()
    )


def audit_group_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all uploads and return the cell-level change log with author, timestamp, and old and new values."""
    return _build_synced_store(Dataset(spark, data_dir)).group_change_log.read()


def upload_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is accepted and how many cells and groups it changes."""
    dataset = Dataset(spark, data_dir)
    changes_df = group_edits.changed_cells(
        dataset.marketing_groups, _load_edits(dataset)
    )
    return group_edits.upload_reports(
        group_edits.validate_uploads(dataset.group_uploads, dataset.marketing_groups),
        changes_df,
    )


def merge_first_changed_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the first changed column of each row.

    This matches a SQL MERGE with one clause per column, for reconciliation with catalogues maintained that way.
    """
    dataset = Dataset(spark, data_dir)
    catalogue_table = Store.scratch(dataset, "marketing_groups").marketing_groups
    catalogue_table.replace(
        group_edits.merge_first_changed_cells(
            catalogue_table.read(), _load_edits(dataset)
        )
    )
    return stringify_arrays(catalogue_table.read())


def group_definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each group with its validity period (SCD Type 2) for point-in-time lookups."""
    dataset = Dataset(spark, data_dir)
    history_table = Store.scratch(dataset).table("group_history")
    history_table.replace(
        group_edits.build_group_history(dataset.marketing_groups, _load_edits(dataset))
    )
    return stringify_arrays(history_table.read())


def reverted_group_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that revert a cell's previous change, with both authors, to detect uploads of stale sheets."""
    dataset = Dataset(spark, data_dir)
    changes_df = checkpoint_df(
        group_edits.changed_cells(dataset.marketing_groups, _load_edits(dataset))
    )
    return group_edits.find_reverted_changes(
        group_sync.build_audit_trail(changes_df, dataset.upload_events)
    )
