"""Trend reports and consistency checks for the stored tag snapshots and the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.analytics import reach, run_history, tag_trends
from tagloom.operators.snapshots import list_completed_days, filter_completed_snapshots
from tagloom.plans import upkeep
from tagloom.sources.dataset import Dataset
from tagloom.sources.store import Store


def tag_reach_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with each tag on every completed day."""
    dataset = Dataset(spark, data_dir)
    return tag_trends.daily_reach(
        dataset.customer_tags,
        list_completed_days(dataset.customer_tags, dataset.run_status),
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure tag co-occurrence on every completed day to help decide which tags to combine."""
    dataset = Dataset(spark, data_dir)
    return tag_trends.tag_cooccurrence(
        filter_completed_snapshots(dataset.customer_tags, dataset.run_status)
    )


def tag_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of consecutive completed days during which each customer held each tag."""
    dataset = Dataset(spark, data_dir)
    return tag_trends.tag_holding_periods(
        dataset.customer_tags,
        list_completed_days(dataset.customer_tags, dataset.run_status),
    )


def approx_tag_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per completed day and tag, then estimate each group's tag reach from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    sketch_table = Store.scratch(dataset).table(
        "tag_sketches", partition_by="exec_date"
    )
    sketch_table.replace_partitions(
        reach.tag_sketches(
            filter_completed_snapshots(dataset.customer_tags, dataset.run_status)
        )
    )
    return reach.tag_list_reach(
        sketch_table.read(), dataset.marketing_groups, "group_uuid"
    )


def approx_group_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's distinct customer count, per day and over the whole audit log."""
    return reach.group_reach(Dataset(spark, data_dir).assignment_log)


def group_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each group's size and share of customers across runs."""
    return run_history.group_size_trend(Dataset(spark, data_dir).assignment_log)


def group_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who stay, change groups, enter or leave between consecutive runs."""
    return run_history.group_migration(Dataset(spark, data_dir).assignment_log)


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's group assignments with validity periods (SCD Type 2) for point-in-time lookups."""
    dataset = Dataset(spark, data_dir)
    history_table = Store.scratch(dataset).table("assignment_history")
    history_table.replace(run_history.assignment_history(dataset.assignment_log))
    return history_table.read()


def group_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long customers stay in the group they were first assigned to."""
    return run_history.group_retention(Dataset(spark, data_dir).assignment_log)


def verify_assignment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged run for duplicates, conflicts and assignments that are no longer valid."""
    dataset = Dataset(spark, data_dir)
    return run_history.verify_log(dataset.assignment_log, dataset.marketing_groups)


def opt_out_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per run and group, the assigned customers who had opted out or were blacklisted."""
    return run_history.opt_out_exposure(Dataset(spark, data_dir).assignment_log)


def compact_assignment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the audit log by day, deduplicating rows, and count stored and original rows per day and group."""
    dataset = Dataset(spark, data_dir)
    compacted_df = upkeep.compact_log(Store.scratch(dataset), dataset.assignment_log)
    return compacted_df.groupBy("log_date", "group_uuid").agg(
        F.count("*").alias("stored_rows"), F.sum("copies").alias("original_rows")
    )


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the status table with stored and pending data to find the days that need a rerun."""
    dataset = Dataset(spark, data_dir)
    return run_history.run_completeness(
        dataset.run_status,
        dataset.customer_tags,
        dataset.assignment_log,
        dataset.feature_feed,
    )
