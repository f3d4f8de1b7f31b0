"""Build rows for the assignment audit log, which records each customer's group and the tags used to assign it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.tags import join_tags, or_empty
from tagloom.operators.matching import NO_GROUP
from tagloom.scaling.skew import salted_join

LOG_COLUMNS = ("create_datetime", "cust_uuid", "cust_tags", "group_uuid", "group_tags")


def with_audit_tags(assignments_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Add `cust_tags` and the group's stored `group_tags` to assignments that include the customer's `tags`.

    Rows with a null id are logged without tags, since those cannot be attributed to anyone.
    """
    group_tags_df = groups_df.filter(F.col("group_uuid") != NO_GROUP).select(
        "group_uuid", F.col("tags").alias("group_tags")
    )
    cust_tags = or_empty(F.when(F.col("cust_uuid").isNotNull(), F.col("tags")))
    return assignments_df.join(group_tags_df, "group_uuid", "left").withColumns(
        {"cust_tags": cust_tags, "group_tags": or_empty("group_tags")}
    )


def enrich_assignments(
    assignments_df: DataFrame,
    snapshot_df: DataFrame,
    groups_df: DataFrame,
    minute: Column,
) -> DataFrame:
    """Build audit log rows from assignments, looking up customer tags in a daily snapshot."""
    customer_tags_df = snapshot_df.filter("cust_uuid IS NOT NULL").select(
        "cust_uuid", "tags"
    )
    enriched_df = salted_join(
        assignments_df.drop("tags", "group_tags"),
        customer_tags_df,
        ["cust_uuid"],
        "left",
    )
    return (
        with_audit_tags(enriched_df, groups_df)
        .withColumn("create_datetime", minute)
        .select(*LOG_COLUMNS)
    )


def format_log_rows(log_df: DataFrame) -> DataFrame:
    """Format tag arrays as comma-separated strings: customer tags sorted ascending, group tags in stored order."""
    formatted_tags = {
        "cust_tags": join_tags(F.sort_array("cust_tags")),
        "group_tags": join_tags("group_tags"),
    }
    return log_df.withColumns(formatted_tags).select(*LOG_COLUMNS)
