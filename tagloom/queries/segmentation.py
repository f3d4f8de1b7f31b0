"""Queries for daily segmentation, rematching and maintenance of their shared tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.business_time import business_day, day_of_minute
from tagloom.operators import audit, matching, snapshots
from tagloom.operators.deliveries import list_deliveries
from tagloom.plans import daily, landing, rematch, status, upkeep
from tagloom.queries.common import RUN_TIME, get_latest_customers, stringify_arrays
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def daily_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every loaded delivery and return each customer's tags and group per stored day."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset, "run_status")
    daily.catch_up(
        store, dataset.feature_feed, dataset.tag_rules, dataset.marketing_groups
    )
    tags = store.customer_tags.read().selectExpr(
        "exec_date AS day", "cust_uuid AS customer", "tags"
    )
    segments = store.assignments.read().join(
        tags, F.expr("exec_date = day AND cust_uuid <=> customer")
    )
    return stringify_arrays(
        segments.select("exec_date", "cust_uuid", "tags", "group_uuid")
    )


def segment_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw deliveries as CSV files, run the daily job for the well-formed ones, and return the audit log."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset, "run_status")
    landing.land_feed_lines(dataset.feed_lines, store.path("landing"))
    landing.segment_landed_files(
        store, store.path("landing"), dataset.tag_rules, dataset.marketing_groups
    )
    return audit.format_log_rows(store.assignment_log.read())


def resume_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the last delivery's run before its final step, restart, and summarise the log."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset, "run_status")
    inputs = dataset.feature_feed, dataset.tag_rules, dataset.marketing_groups
    deliveries = list_deliveries(dataset.feature_feed)
    daily.DailyRun(store, *inputs, deliveries[:-1]).run()
    interrupted_run = daily.DailyRun(store, *inputs, deliveries[-1:])
    interrupted_run.open_days()
    interrupted_run.store_results()

    daily.catch_up(store, *inputs)
    counts = (
        store.assignment_log.read()
        .groupBy("create_datetime", "group_uuid")
        .agg(F.count("*").alias("logged_rows"))
    )
    same_day = day_of_minute("create_datetime") == F.col("exec_date")
    return counts.join(store.run_status.read(), same_day, "left").drop("exec_date")


def rematch_latest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rematch the latest completed snapshot against the current groups and return the new audit log rows."""
    store = Store.scratch(
        Dataset(spark, data_dir),
        "customer_tags",
        "run_status",
        "marketing_groups",
        "assignment_log",
    )
    return audit.format_log_rows(rematch.rematch_latest(store, run_time).logged)


def backfill_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill assignments for every completed day using the current groups, so that days are comparable."""
    store = Store.scratch(
        Dataset(spark, data_dir), "customer_tags", "run_status", "marketing_groups"
    )
    return rematch.backfill_assignments(store)


def latest_completed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fully written tag snapshot."""
    dataset = Dataset(spark, data_dir)
    snapshot = snapshots.get_latest_completed_snapshot(
        dataset.customer_tags, dataset.run_status
    )
    customer_tags = snapshot.selectExpr(
        "exec_date", "cust_uuid", "sort_array(array_compact(tags)) AS tags"
    )
    return stringify_arrays(
        customer_tags.withColumn("tag_count", F.size("tags").cast("bigint"))
    )


def preview_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview group assignments for the first ten customers of the latest completed day. Writes nothing."""
    dataset = Dataset(spark, data_dir)
    preview_customers = snapshots.preview_assignments(get_latest_customers(dataset))
    return matching.assign_groups(preview_customers, dataset.marketing_groups).select(
        "cust_uuid", "group_uuid"
    )


def score_group_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.75
) -> DataFrame:
    """Return the latest completed day's customer-group pairs that share at least `min_share` of the group's tags."""
    dataset = Dataset(spark, data_dir)
    criteria = matching.MatchCriteria(min_share=min_share)
    pairs = matching.score_group_pairs(
        get_latest_customers(dataset), dataset.marketing_groups, criteria
    )
    return pairs.select("cust_uuid", "group_uuid", "tag_overlap")


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tags shared by the customer and the group in each audit log row."""
    scored = matching.tag_overlap(
        Dataset(spark, data_dir).assignment_log, "cust_tags", "group_tags"
    )
    return scored.select("create_datetime", "cust_uuid", "group_uuid", "tag_overlap")


def best_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the logged group with the highest tag overlap for each run and customer."""
    return matching.select_best_group(
        tag_overlap(spark, data_dir), by=["create_datetime", "cust_uuid"]
    )


def enrich_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every logged assignment with the current tags of its customer and group."""
    dataset = Dataset(spark, data_dir)
    lookups = get_latest_customers(dataset), dataset.marketing_groups
    return audit.format_log_rows(
        audit.enrich_assignments(
            dataset.assignment_log, *lookups, F.col("create_datetime")
        )
    )


def upsert_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the loaded deliveries' business days as complete and report which rows were updated, inserted or kept."""
    dataset = Dataset(spark, data_dir)
    deliveries = dataset.feature_feed.select("received_at").distinct()
    updates = deliveries.select(
        business_day("received_at").alias("exec_date"), F.lit(True).alias("status")
    ).distinct()
    return status.upsert_status(Store.scratch(dataset, "run_status"), updates)


def upsert_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each customer's current tags by upserting the completed snapshots in order."""
    dataset = Dataset(spark, data_dir)
    return stringify_arrays(
        upkeep.update_current_tags(
            Store.scratch(dataset), dataset.customer_tags, dataset.run_status
        )
    )
