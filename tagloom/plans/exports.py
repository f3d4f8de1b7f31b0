"""Export campaign lists and daily assignment changes for downstream systems."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import or_blank
from tagloom.operators.campaigns import diff_assignments, build_campaign_list
from tagloom.operators.matching import GroupMatcher
from tagloom.operators.snapshots import list_completed_days, filter_by_days
from tagloom.scaling.scratch import checkpoint_df
from tagloom.sources.files import Folder
from tagloom.sources.sheets import read_sheets, write_sheets
from tagloom.sources.store import Store

logger = logging.getLogger(__name__)

EXPORT_SCHEMA = "cust_uuid string, group_uuid string, marketing_copy string"


@dataclass(frozen=True)
class CampaignExport:
    """The export path and the number of suppressed customers per reason."""

    path: str
    suppressed: dict[str, int]


def export_campaign(
    store: Store, customers: DataFrame, groups: DataFrame, day: str
) -> CampaignExport:
    """Write one day's contactable customers and their marketing copy as CSV, partitioned by group.

    Files are written to a staging directory and then moved to `campaigns/<day>`, so that path never contains more than
    one export. Any previous export is archived in `superseded_campaigns`.
    """
    campaign_list = checkpoint_df(build_campaign_list(customers, groups))
    # Rebalance to split large groups across tasks. Join the marketing copy afterwards to avoid shuffling it.
    contactable = campaign_list.filter("suppressed IS NULL").hint(
        "rebalance", "group_uuid"
    )
    export_df = contactable.join(groups, "group_uuid").select(
        "cust_uuid",
        "group_uuid",
        "marketing_copy",
        F.url_encode("group_uuid").alias("group"),
    )
    root = Folder(store.spark, store.folder)
    export_dir = f"campaigns/{day}"
    attempt_id = f"{day}-{uuid.uuid4().hex}"
    write_sheets(
        export_df, store.path(f"staged_campaigns/{attempt_id}"), partition_by="group"
    )
    if root.exists(export_dir):
        root.move(export_dir, f"superseded_campaigns/{attempt_id}")
    root.move(f"staged_campaigns/{attempt_id}", export_dir)
    path = store.path(export_dir)

    suppressed_counts = dict(
        campaign_list.filter("suppressed IS NOT NULL")
        .groupBy("suppressed")
        .count()
        .collect()
    )
    logger.info("Exported %s to %s, suppressing %s.", day, path, suppressed_counts)
    return CampaignExport(path, suppressed_counts)


def read_campaign(store: Store, day: str) -> DataFrame:
    """Read the campaign export for `day`."""
    df = read_sheets(store.spark, store.path(f"campaigns/{day}"), EXPORT_SCHEMA)
    return df.select(*(or_blank(column).alias(column) for column in df.columns))


def export_assignment_delta(
    store: Store, snapshots: DataFrame, run_status: DataFrame, groups: DataFrame
) -> DataFrame:
    """Write and return the assignment changes between the last two completed days."""
    days = list_completed_days(snapshots, run_status)
    matcher = GroupMatcher(groups)
    delta = diff_assignments(
        *(
            matcher.assign(filter_by_days(snapshots, day))
            for day in (days[-2:-1], days[-1:])
        )
    )
    if not days:
        return delta
    table = store.table("assignment_deltas", partition_by="exec_date")
    table.replace_partitions(delta.withColumn("exec_date", F.lit(days[-1])), days[-1:])
    return table.read(days[-1:]).drop("exec_date")
