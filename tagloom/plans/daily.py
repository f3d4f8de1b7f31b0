"""The daily job: score the feed, tag customers, assign groups, write the daily partitions and log the run.

A day's status stays false from the first write to the last, so readers never see a partially written day. Each step
overwrites the output of earlier attempts, so an interrupted job can simply be rerun.
"""

import hashlib
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.operators.audit import with_audit_tags
from tagloom.operators.deliveries import (
    RunTime,
    filter_by_deliveries,
    get_latest_delivery_per_day,
    list_deliveries,
    with_delivery_dates,
)
from tagloom.operators.matching import assign_groups
from tagloom.operators.scoring import score_features
from tagloom.operators.tagging import tag_customers
from tagloom.plans import status
from tagloom.scaling.scratch import stored
from tagloom.sources.feed_csv import MalformedFeed, read_feature_feed
from tagloom.sources.files import Folder
from tagloom.sources.store import Store
from tagloom.sources.table import stage_concurrently

logger = logging.getLogger(__name__)

# A delivery's assignment log partition is named with this prefix followed by its timestamp.
_RUN_PREFIX = "daily-"


def segment(
    feed: DataFrame, rules: DataFrame, groups: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `by` columns, `cust_uuid`, `tags`, `group_uuid` and `tag_overlap` for each tagged customer.

    This is the job's entire computation: one scan of the feed and one shuffle of narrow rows.
    """
    return assign_groups(tag_customers(feed, rules, by), groups)


@dataclass(frozen=True)
class DailyRun:
    """A run of the daily job over selected deliveries of a feed with a `received_at` column.

    Multiple deliveries share one pass over the feed and produce the same tables as running them sequentially.
    `refused` deliveries only leave their day incomplete, unless superseded by a later delivery. `source` identifies the
    feed's input files and is recorded in the assignment log's metadata.
    """

    store: Store
    feed: DataFrame | None
    rules: DataFrame
    groups: DataFrame
    deliveries: Sequence[RunTime]
    refused: Sequence[RunTime] = ()
    source: str | None = None

    def run(self) -> None:
        """Mark the days incomplete, write the results, then mark the finished days complete."""
        self.open_days()
        self.store_results()
        self.close_days()

    def open_days(self) -> None:
        """Mark each day whose latest delivery is in this run as incomplete."""
        run_deliveries = {*self.deliveries, *self.refused}
        latest_per_day = get_latest_delivery_per_day(
            run_deliveries.union(
                _get_logged_deliveries(self.store),
                status.get_pending_deliveries(self.store),
            )
        )
        status.open_days(self.store, run_deliveries.intersection(latest_per_day))

    def store_results(self) -> None:
        """Write scores, tags, assignments and log rows. The log commits last, so a logged delivery is fully written."""
        if not self.deliveries:
            return
        store = self.store
        latest_per_day = get_latest_delivery_per_day(
            {*_get_logged_deliveries(store), *self.deliveries}
        )
        to_publish = [
            delivery for delivery in latest_per_day if delivery in self.deliveries
        ]

        feed = filter_by_deliveries(self.feed, self.deliveries)
        assigned = stored(segment(feed, self.rules, self.groups, by=["received_at"]))
        daily_rows = with_delivery_dates(assigned, to_publish)
        run_id = F.concat(
            F.lit(_RUN_PREFIX), F.unix_micros("received_at").cast("string")
        )
        log_rows = with_delivery_dates(assigned, self.deliveries).withColumn(
            "run_id", run_id
        )
        staged_scores, staged_tags, staged_assignments, staged_log = stage_concurrently(
            (
                store.feature_scores,
                score_features(filter_by_deliveries(feed, latest_per_day[-1:])),
            ),
            (store.customer_tags, daily_rows),
            (store.assignments, daily_rows),
            (store.assignment_log, with_audit_tags(log_rows, self.groups)),
        )

        if latest_per_day[-1] in to_publish:
            store.feature_scores.replace(staged_scores)
        store.customer_tags.replace_partitions(
            staged_tags, [delivery.day for delivery in to_publish]
        )
        store.assignments.replace_partitions(
            staged_assignments, [delivery.day for delivery in to_publish]
        )
        completed = {*get_completed_deliveries(store), *self.deliveries}
        attempts = [
            attempt
            for delivery, attempt in status.get_pending_deliveries(store).items()
            if delivery in completed
        ]
        log_partitions = [
            f"{_RUN_PREFIX}{delivery.micros}" for delivery in self.deliveries
        ]
        sources = store.assignment_log.notes().get("sources", []) + (
            [self.source] if self.source else []
        )
        store.assignment_log.replace_partitions(
            staged_log, log_partitions, notes={"attempts": attempts, "sources": sources}
        )
        logger.info(
            "Segmented %d deliveries into %s.", len(self.deliveries), store.folder
        )

    def close_days(self) -> None:
        """Mark each day whose delivery has finished as complete, including days left incomplete by earlier runs."""
        status.close_days(
            self.store,
            status.get_pending_deliveries(self.store).keys()
            & get_completed_deliveries(self.store),
        )


def get_completed_deliveries(store: Store) -> set[RunTime]:
    """Return the deliveries whose latest attempt committed its daily tables and log rows."""
    logged_attempts = store.assignment_log.notes().get("attempts", [])
    pending = status.get_pending_deliveries(store).items()
    return _get_logged_deliveries(store) - {
        delivery for delivery, attempt in pending if attempt not in logged_attempts
    }


def _get_logged_deliveries(store: Store) -> set[RunTime]:
    run_ids = (
        run_id
        for run_id in store.assignment_log.parts()
        if run_id.startswith(_RUN_PREFIX)
    )
    return {RunTime(int(run_id.removeprefix(_RUN_PREFIX))) for run_id in run_ids}


def run_daily(
    store: Store,
    feed: DataFrame | str,
    rules: DataFrame,
    groups: DataFrame,
    run_time: datetime | None = None,
) -> bool:
    """Run the daily job for one delivery, timestamped with `run_time`.

    `feed` is a DataFrame, or a path to CSV files with headers or to `.parquet` files. Another feed with the same
    timestamp overwrites that run in the log. If `run_time` is omitted, an unfinished run from today is resumed if there
    is one; otherwise a new run starts at the current time.

    Returns False without writing results if the feed is missing, empty or already processed (same file paths, sizes and
    modification times). A malformed file raises an error and leaves the day incomplete.
    """
    delivery = RunTime.of(run_time) if run_time else _resolve_run_time(store)
    source_hash = None
    if isinstance(feed, str):
        files = [file for file in Folder(store.spark, feed).files() if file.size]
        source_hash = hashlib.sha256(json.dumps(files).encode()).hexdigest()
        if source_hash in store.assignment_log.notes().get("sources", []):
            DailyRun(store, None, rules, groups, []).close_days()
            files = []
        try:
            feed = _read_delivery(store, feed) if files else None
        except MalformedFeed:
            DailyRun(store, None, rules, groups, [], refused=[delivery]).run()
            raise
    if feed is None or feed.isEmpty():
        logger.warning(
            "No new feed has arrived for %s; nothing was stored.", delivery.day
        )
        return False
    timestamped_feed = feed.withColumn("received_at", F.lit(delivery.instant))
    DailyRun(
        store, timestamped_feed, rules, groups, [delivery], source=source_hash
    ).run()
    return True


def _read_delivery(store: Store, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return store.spark.read.schema(schemas.FEED_FILE).parquet(path)
    return read_feature_feed(store.spark, path)


def _resolve_run_time(store: Store) -> RunTime:
    now = RunTime.of(datetime.now(UTC))
    return next(
        (run for run in status.get_pending_deliveries(store) if run.day == now.day), now
    )


def catch_up(
    store: Store, feed: DataFrame, rules: DataFrame, groups: DataFrame
) -> list[RunTime]:
    """Process and return all deliveries in `feed` that are not yet complete in the store."""
    pending = sorted(set(list_deliveries(feed)) - get_completed_deliveries(store))
    DailyRun(store, feed, rules, groups, pending).run()
    return pending
