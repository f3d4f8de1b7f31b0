"""Apply any number of uploaded group sheets to the catalogue in a single batch.

An upload is identified by `received_at` and `object_name`, and uploads are applied in that order. An upload with a
duplicate group id is rejected entirely. Null and unknown ids are ignored. See `operators.cells` for the merge rules.

The result is equivalent to merging the uploads sequentially, without running a job per upload: a cell's value before
each upload is the latest previously uploaded value, falling back to the stored one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import or_empty, parse_tag_literal
from tagloom.operators.cells import (
    ComparedColumn,
    alias_old_columns,
    changes,
    get_compared_columns,
    merge_changed_columns,
)
from tagloom.scaling.ordered import (
    RANGE_BUCKET,
    with_range_buckets,
    with_previous,
    with_exclusive_cumsum,
)
from tagloom.scaling.scratch import checkpoint_df

GROUP = "group_uuid"
UPLOAD_KEY = ["received_at", "object_name"]


def parse_tag_lists(sheets: DataFrame) -> DataFrame:
    """Parse the `tags` literal of each sheet row into an array. A blank cell becomes an empty array, clearing the tags."""
    return sheets.withColumn("tags", parse_tag_literal("tags"))


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Return the keys of uploads that contain a duplicate non-null group id.

    The result is checkpointed so that it gets its own shuffle in downstream joins, which lets adaptive query execution
    split the skewed partition of a very large upload.
    """
    id_counts = (
        uploads.filter(F.col(GROUP).isNotNull()).groupBy(*UPLOAD_KEY, GROUP).count()
    )
    return checkpoint_df(id_counts.filter("count > 1").select(*UPLOAD_KEY).distinct())


def get_accepted_edits(
    uploads: DataFrame, groups: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Return the parsed rows for known groups, excluding the `rejected` uploads (computed if not provided)."""
    rejected = refused_uploads(uploads) if rejected is None else rejected
    return parse_tag_lists(
        uploads.join(groups.select(GROUP), GROUP, "left_semi").join(
            rejected, UPLOAD_KEY, "left_anti"
        )
    )


def get_bucketed_edits(uploads: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the accepted edits with range buckets, so that a heavily edited group is spread across tasks."""
    return with_range_buckets(get_accepted_edits(uploads, groups), [GROUP], UPLOAD_KEY)


def with_cell_versions(edits: DataFrame, groups: DataFrame) -> DataFrame:
    """Wrap each non-null cell in a struct that sorts by upload key, and alias `received_at` as `last_upload_at`."""
    versioned_columns = (
        F.when(
            F.col(column.name).isNotNull(),
            F.struct(*UPLOAD_KEY, F.col(column.name).alias("value")),
        ).alias(column.name)
        for column in get_compared_columns(groups, edits, GROUP)
    )
    return edits.select(
        GROUP, F.col("received_at").alias("last_upload_at"), *versioned_columns
    )


def newest_cells(versions: DataFrame) -> DataFrame:
    """Aggregate the output of `with_cell_versions` to one row per group with the latest version of each cell.

    Results can be unioned and re-aggregated in any order.
    """
    return versions.groupBy(GROUP).agg(
        *(F.max(column).alias(column) for column in versions.columns if column != GROUP)
    )


def apply_latest_cells(groups: DataFrame, latest_cells: DataFrame) -> DataFrame:
    """Merge the values returned by `newest_cells` into the catalogue."""
    columns = get_compared_columns(groups, latest_cells.drop("last_upload_at"), GROUP)
    updates = latest_cells.select(
        GROUP, *(F.col(column.name)["value"].alias(column.name) for column in columns)
    )
    return merge_changed_columns(groups, updates, GROUP, check=False)


def reset_superseded_cells(
    edits: DataFrame, groups: DataFrame, latest_cells: DataFrame
) -> DataFrame:
    """Reset each edited cell to its stored value if `latest_cells` has a version from a later upload."""
    columns = [
        column.name
        for column in get_compared_columns(groups, edits, GROUP)
        if column.name in latest_cells.columns
    ]
    state = latest_cells.select(GROUP, F.struct(*columns).alias("_newest"))
    state = state.join(groups.select(GROUP, F.struct(*columns).alias("_stored")), GROUP)

    def resolve_value(column: str) -> Column:
        is_superseded = F.struct(*UPLOAD_KEY) < F.col("_newest")[column].dropFields(
            "value"
        )
        return F.when(is_superseded, F.col("_stored")[column]).otherwise(F.col(column))

    joined = edits.join(state, GROUP, "left")
    return joined.withColumns(
        {column: resolve_value(column) for column in columns}
    ).select(*edits.columns)


def merge_edits(groups: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge the output of `get_accepted_edits` into the catalogue, using one aggregation with a map-side combine."""
    return apply_latest_cells(groups, newest_cells(with_cell_versions(edits, groups)))


def merge_first_changed_cells(groups: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge only the first changed cell of each edit from `get_bucketed_edits` into the catalogue.

    Columns are processed one at a time. Once an edit changes a column, its later columns are set to null. For the next
    column, the remaining edits behave as in a regular merge.
    """
    columns = get_compared_columns(groups, edits, GROUP)
    for index, column in enumerate(columns[:-1]):
        masked = {
            later.name: F.when(~column.changed(), F.col(later.name))
            for later in columns[index + 1 :]
        }
        edits = checkpoint_df(
            _with_previous_state(groups, edits, [column])
            .withColumns(masked)
            .drop(column.old_name)
        )
    return merge_edits(groups, edits)


def changed_cells(groups: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per cell changed by an edit from `get_bucketed_edits`, relative to the state before its upload."""
    columns = get_compared_columns(groups, edits, GROUP)
    return _with_previous_state(groups, edits, columns).select(
        *UPLOAD_KEY, GROUP, F.inline(changes(columns))
    )


def find_reverted_changes(change_log: DataFrame) -> DataFrame:
    """Return the logged changes that revert a cell's previous change, as happens when a stale sheet is uploaded.

    Adds the timestamp (`undone_from`) and author (`undone_executor`) of the reverted change.
    """
    lag_columns = {"undone": F.struct("previous_value", "received_at", "executor")}
    keys = [GROUP, "column_name"]
    lagged = with_previous(
        with_range_buckets(change_log, keys, UPLOAD_KEY),
        keys,
        F.col(RANGE_BUCKET),
        UPLOAD_KEY,
        lag_columns,
    )
    return lagged.filter("new_value = undone.previous_value").selectExpr(
        *change_log.columns,
        "undone.received_at AS undone_from",
        "undone.executor AS undone_executor",
    )


def count_changes(change_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the `changed_cells` and distinct `changed_groups` in a change log, grouped by the `by` columns."""
    per_group = change_log.groupBy(*by, GROUP).count()
    return per_group.groupBy(*by).agg(
        F.expr("coalesce(sum(count), 0) AS changed_cells"),
        F.count("*").alias("changed_groups"),
    )


def validate_uploads(uploads: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each upload's `accepted` flag, `row_count` and number of `ignored_rows` (null or unknown group ids)."""
    known_groups = groups.select(GROUP, F.lit(True).alias("known"))
    id_counts = (
        uploads.groupBy(*UPLOAD_KEY, GROUP).count().join(known_groups, GROUP, "left")
    )
    return id_counts.groupBy(*UPLOAD_KEY).agg(
        F.expr(f"bool_and(count = 1 OR {GROUP} IS NULL) AS accepted"),
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(known, 0, count)) AS ignored_rows"),
    )


def upload_reports(validation_results: DataFrame, change_log: DataFrame) -> DataFrame:
    """Add each upload's change counts to the output of `validate_uploads`."""
    return validation_results.join(
        count_changes(change_log, UPLOAD_KEY), ["object_name", "received_at"], "left"
    ).fillna(0)


def build_group_history(groups: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every group, with `version_no`, `valid_from` and `valid_to`.

    The stored row is version 1 and has a null `valid_from`. Each edit from `get_bucketed_edits` that changes a cell
    creates a new version. The current version has a null `valid_to`.
    """
    columns = get_compared_columns(groups, edits, GROUP)
    new_versions = (
        _with_previous_state(groups, edits, columns)
        .filter(F.size(changes(columns)) > 0)
        .select(
            GROUP,
            RANGE_BUCKET,
            *UPLOAD_KEY,
            *(column.merged().alias(column.name) for column in columns),
        )
        .join(groups.drop(*(column.name for column in columns)), GROUP)
    )
    versions = checkpoint_df(groups.unionByName(new_versions, allowMissingColumns=True))
    numbered = with_exclusive_cumsum(
        versions, [GROUP], F.col(RANGE_BUCKET), UPLOAD_KEY, "earlier", F.lit(1)
    )
    next_versions = numbered.selectExpr(
        GROUP, "earlier - 1 AS earlier", "received_at AS valid_to"
    )
    return numbered.join(next_versions, [GROUP, "earlier"], "left").select(
        GROUP,
        (F.col("earlier") + 1).alias("version_no"),
        F.col("received_at").alias("valid_from"),
        "valid_to",
        *(column for column in groups.columns if column != GROUP),
    )


def _with_previous_state(
    groups: DataFrame, edits: DataFrame, columns: Sequence[ComparedColumn]
) -> DataFrame:
    """Add to each edit the values of the given columns immediately before its upload."""
    lag_columns = {f"_uploaded_{column.name}": F.col(column.name) for column in columns}
    lagged = with_previous(edits, [GROUP], F.col(RANGE_BUCKET), UPLOAD_KEY, lag_columns)
    stored = alias_old_columns(
        groups.select(GROUP, *(column.name for column in columns)), columns
    )
    old_values = {
        column.old_name: _held(column, F.col(name))
        for column, name in zip(columns, lag_columns, strict=True)
    }
    return lagged.join(stored, GROUP).withColumns(old_values).drop(*lag_columns)


def _held(column: ComparedColumn, uploaded_value: Column) -> Column:
    stored_value = (
        or_empty(column.old_name) if column.is_list else F.col(column.old_name)
    )
    return F.when(stored_value.isNotNull(), F.coalesce(uploaded_value, stored_value))
