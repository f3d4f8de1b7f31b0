"""Reassign stored customers to the current groups after a catalogue change. Tags are not recomputed."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.audit import LOG_COLUMNS, with_audit_tags
from tagloom.operators.deliveries import RunTime
from tagloom.operators.matching import GroupMatcher, assign_groups
from tagloom.operators.snapshots import list_completed_days, get_latest_completed_day
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.store import Store
from tagloom.sources.table import stage_concurrently

logger = logging.getLogger(__name__)


class NoCompletedDay(LookupError):
    """Raised when the status table has no completed day."""


@dataclass(frozen=True)
class RematchResult:
    """The re-matched day and the rows added to the assignment log."""

    exec_date: str
    logged: DataFrame


def rematch_latest(store: Store, run_time: datetime) -> RematchResult:
    """Overwrite the assignments for the latest completed day, and log them as a run at `run_time`."""
    run = RunTime.of(run_time)
    day = get_latest_completed_day(store.run_status.read())
    if day is None:
        raise NoCompletedDay(
            f"No day in {store.folder} is complete, so there is nothing to re-match."
        )

    groups = store.marketing_groups.read()
    assigned = checkpoint_df(assign_groups(store.customer_tags.read([day]), groups))
    log_table = store.assignment_log
    run_id = f"rematch-{run.micros}"
    audit_cols = {"create_datetime": F.lit(run.minute), "run_id": F.lit(run_id)}
    staged_assignments, staged_log = stage_concurrently(
        (store.assignments, assigned),
        (log_table, with_audit_tags(assigned, groups).withColumns(audit_cols)),
    )
    store.assignments.replace_partitions(staged_assignments, [day])
    log_table.replace_partitions(staged_log, [run_id])
    logger.info("Re-matched %s as run %s.", day, run.minute)
    return RematchResult(day, log_table.read([run_id]).select(*LOG_COLUMNS))


def backfill_assignments(store: Store, days_per_commit: int = 31) -> DataFrame:
    """Overwrite and return the assignments for every completed day, so that history is comparable.

    Progress is committed with the data and tied to the catalogue version. An interrupted backfill resumes with the
    remaining days, while another catalogue change causes all days to be reprocessed.
    """
    snapshots = store.customer_tags
    assignments = store.assignments
    catalogue_version = store.marketing_groups.version()
    progress = assignments.notes().get("backfill", {})
    backfilled_days = (
        progress["days"]
        if progress.get("catalogue_version") == catalogue_version
        else []
    )

    days = list_completed_days(snapshots.read(), store.run_status.read())
    remaining_days = [day for day in days if day not in backfilled_days]
    matcher = GroupMatcher(store.marketing_groups.read())
    for start in range(0, len(remaining_days), days_per_commit):
        batch = remaining_days[start : start + days_per_commit]
        backfilled_days = backfilled_days + batch
        metadata = {
            "backfill": {
                "catalogue_version": catalogue_version,
                "days": backfilled_days,
            }
        }
        assignments.replace_partitions(
            matcher.assign(snapshots.read(batch)), batch, metadata
        )
    return assignments.read(days)
