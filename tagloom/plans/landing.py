"""Ingest raw CSV deliveries from a landing directory and run the daily job on them.

Each delivery has its own `delivery=<microseconds since the epoch>` subdirectory, so file names may repeat. Give the
subdirectory that name only after all its files are written. Files are never moved or deleted: the assignment log tracks
completed deliveries, and a rejected delivery is retried once it is fixed.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.deliveries import RunTime, list_deliveries
from tagloom.plans.daily import DailyRun, get_completed_deliveries
from tagloom.sources.feed_csv import (
    load_feed_files,
    find_malformed_lines,
    write_feed_files,
)
from tagloom.sources.files import Folder
from tagloom.sources.store import Store

logger = logging.getLogger(__name__)

_PARTITION_PREFIX = "delivery="


@dataclass(frozen=True)
class LandingReport:
    """The segmented deliveries, and the rejected deliveries with their malformed line counts."""

    segmented: list[RunTime]
    refused: dict[RunTime, int]


def land_feed_lines(feed_lines: DataFrame, landing_dir: str) -> None:
    """Write archived raw feed lines to a new landing directory as CSV files, partitioned by delivery."""
    write_feed_files(
        feed_lines.withColumn("delivery", F.unix_micros("received_at")),
        landing_dir,
        "delivery",
    )


def segment_landed_files(
    store: Store, landing_dir: str, rules: DataFrame, groups: DataFrame
) -> LandingReport:
    """Run the daily job for each pending delivery in `landing_dir` that has records and no malformed lines."""
    spark = store.spark
    dir_names = (
        name
        for name in Folder(spark, landing_dir).names()
        if name.startswith(_PARTITION_PREFIX)
    )
    paths = {
        RunTime(int(name.removeprefix(_PARTITION_PREFIX))): f"{landing_dir}/{name}"
        for name in dir_names
    }
    unfinished = sorted(paths.keys() - get_completed_deliveries(store))
    pending = [
        delivery
        for delivery in unfinished
        if any(file.size for file in Folder(spark, paths[delivery]).files())
    ]

    feed, accepted, rejected = None, [], {}
    if pending:
        loaded = load_feed_files(
            spark, [paths[delivery] for delivery in pending], landing_dir, by="delivery"
        )
        feed = loaded.records.withColumn("received_at", F.timestamp_micros("delivery"))
        accepted = [
            RunTime(micros)
            for micros in sorted(loaded.valid.keys() - loaded.malformed.keys())
        ]
        rejected = {
            RunTime(micros): malformed_count
            for micros, malformed_count in sorted(loaded.malformed.items())
        }
    for delivery, malformed_count in rejected.items():
        logger.warning(
            "Refused the delivery in %s: %d malformed lines.",
            paths[delivery],
            malformed_count,
        )
    DailyRun(store, feed, rules, groups, accepted, list(rejected)).run()
    return LandingReport(accepted, rejected)


def quarantine_lines(store: Store, feed_lines: DataFrame) -> DataFrame:
    """Write malformed lines to the quarantine table, partitioned by delivery, and return the table's contents."""
    table = store.table("feed_quarantine", partition_by="delivery")
    malformed = find_malformed_lines(feed_lines).withColumn(
        "delivery", F.unix_micros("received_at").cast("string")
    )
    table.replace_partitions(
        malformed, [str(delivery.micros) for delivery in list_deliveries(feed_lines)]
    )
    return table.read().drop("delivery")
