"""Select completed daily snapshots from a date-partitioned table.

Dates are collected first and applied as literal filters to enable partition pruning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.scaling.bounded import (
    MAX_LITERALS,
    filter_by_values,
    collect_if_small,
    list_periods,
)


def get_latest_completed_day(run_status: DataFrame) -> str | None:
    """Return the latest `exec_date` whose status is true, or None if there is none."""
    latest_run = run_status.filter("status").orderBy(F.desc("exec_date")).first()
    return latest_run.exec_date if latest_run else None


def get_latest_completed_snapshot(
    snapshots: DataFrame, run_status: DataFrame
) -> DataFrame:
    """Return the rows for the latest completed day, with no fallback to an earlier day if it is empty."""
    return snapshots.filter(
        F.col("exec_date") == F.lit(get_latest_completed_day(run_status))
    )


def filter_completed_snapshots(
    snapshots: DataFrame, run_status: DataFrame
) -> DataFrame:
    """Return the rows for all completed days."""
    completed_days = run_status.filter("status").select("exec_date")
    if (collected_rows := collect_if_small(completed_days, MAX_LITERALS)) is not None:
        return filter_by_days(snapshots, [row.exec_date for row in collected_rows])
    return snapshots.join(completed_days, "exec_date", "left_semi").select(
        *snapshots.columns
    )


def list_completed_days(snapshots: DataFrame, run_status: DataFrame) -> list[str]:
    """List the completed days that still have stored rows, in ascending order."""
    stored_days = snapshots.select("exec_date").distinct()
    return list_periods(
        stored_days.join(run_status.filter("status"), "exec_date"), "exec_date"
    )


def filter_by_days(snapshots: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return the rows whose `exec_date` is in `days`."""
    return filter_by_values(snapshots, "exec_date", days)


def preview_assignments(assignments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows ordered by `cust_uuid`, nulls last, so that the preview is deterministic."""
    return assignments.orderBy(F.asc_nulls_last("cust_uuid")).limit(limit)
