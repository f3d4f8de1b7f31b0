"""Maintenance jobs that keep derived tables in sync with the feed, snapshots and assignment log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.business_time import day_of_minute
from tagloom.functions.tags import or_empty
from tagloom.operators.audit import LOG_COLUMNS
from tagloom.operators.deliveries import (
    filter_by_deliveries,
    get_latest_delivery_per_day,
    list_deliveries,
    with_delivery_dates,
)
from tagloom.operators.snapshots import list_completed_days, filter_by_days
from tagloom.operators.tagging import count_tag_hits
from tagloom.operators.upsert import upsert_snapshot
from tagloom.sources.store import Store


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table does not reconcile with the source row count."""


def store_tag_hits(store: Store, feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Write the customer tags and hit counts for each feed day, and return the `tag_hits` table."""
    deliveries = get_latest_delivery_per_day(list_deliveries(feed))
    hit_counts = count_tag_hits(
        filter_by_deliveries(feed, deliveries), rules, by=["received_at"]
    )
    daily_hits = with_delivery_dates(hit_counts, deliveries).select(
        "exec_date", "cust_uuid", "tags", "tag_counts"
    )
    table = store.table("tag_hits", partition_by="exec_date")
    table.replace_partitions(daily_hits, [delivery.day for delivery in deliveries])
    return table.read()


def update_current_tags(
    store: Store, snapshots: DataFrame, run_status: DataFrame
) -> DataFrame:
    """Upsert completed days after the watermark into `current_tags`, one commit per day, and return the table."""
    table = store.current_tags
    watermark = table.notes().get("applied_through")
    for day in list_completed_days(snapshots, run_status):
        if watermark is None or day > watermark:
            table.replace(
                upsert_snapshot(table.read(), filter_by_days(snapshots, [day])),
                notes={"applied_through": day},
            )
    return table.read()


def compact_log(store: Store, assignment_log: DataFrame) -> DataFrame:
    """Deduplicate an assignment log, counting occurrences in `copies`, then write it partitioned by day and return it.

    The existing `compacted_log` is replaced only after verifying that `copies` sums to the source row count.
    """
    normalized = assignment_log.withColumns(
        {"cust_tags": or_empty("cust_tags"), "group_tags": or_empty("group_tags")}
    )
    deduplicated = normalized.groupBy(*LOG_COLUMNS).agg(F.count("*").alias("copies"))

    def validate_row_count(written: DataFrame) -> None:
        actual_count = written.agg(F.sum("copies")).first()[0] or 0
        expected_count = assignment_log.count()
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"The compacted log stands for {actual_count} rows, but the log has {expected_count}."
            )

    table = store.table("compacted_log", partition_by="log_date")
    # Without rebalancing, every task would write a small file to every date partition.
    rebalanced = deduplicated.withColumn(
        "log_date", day_of_minute("create_datetime")
    ).hint("rebalance", "log_date")
    table.replace(rebalanced, check=validate_row_count)
    return table.read()
