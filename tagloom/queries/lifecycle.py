"""Simulations of the ingestion and permanent erasure jobs, run on scratch copies of the tables."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.business_time import BUSINESS_ZONE, business_day, day_of_minute
from tagloom.operators.deliveries import RunTime, filter_by_deliveries, list_deliveries
from tagloom.plans import erasure, scheduled
from tagloom.scaling.bounded import broadcast_if_small, list_periods, create_local_df
from tagloom.scaling.scratch import checkpoint_df, delete_scratch
from tagloom.sources.dataset import Dataset
from tagloom.sources.files import Folder
from tagloom.sources.store import Store


def process_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay delivery and upload arrivals, run the scheduled job at noon, and report what each run ingested."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset, "marketing_groups", "run_status")
    landing_dir = Folder(spark, store.path("landing"))
    feed_name = scheduled.FEED_NAMES[1]
    scheduled.land_uploads(dataset.group_uploads, landing_dir.path)
    deliveries = list_deliveries(dataset.feature_feed)
    upload_days = list_periods(
        dataset.group_uploads, business_day("received_at").alias("day")
    )

    runs, landed_delivery = [], None
    for run_time in _get_noon_run_times(
        [*(delivery.day for delivery in deliveries), *upload_days]
    ):
        latest_delivery = max(
            (delivery for delivery in deliveries if delivery <= run_time), default=None
        )
        if latest_delivery != landed_delivery:
            landed_delivery = latest_delivery
            delivery_df = filter_by_deliveries(
                dataset.feature_feed, [landed_delivery]
            ).drop("received_at")
            delivery_df.write.mode("overwrite").parquet(
                f"{landing_dir.path}/{feed_name}"
            )
            for file in landing_dir.files(feed_name):
                landing_dir.set_modified(file, landed_delivery.micros)
        run = scheduled.process_new_files(
            store,
            landing_dir.path,
            dataset.tag_rules,
            dataset.upload_events,
            run_time.instant,
        )
        runs.append(
            (
                run_time.day,
                landed_delivery.instant if run.feed_taken else None,
                run.uploads_taken,
            )
        )

    log_df = store.assignment_log.read()
    log_counts_df = log_df.groupBy(
        day_of_minute("create_datetime").alias("exec_date"), "group_uuid"
    ).count()
    return (
        create_local_df(
            spark,
            runs,
            "exec_date string, feed_received_at timestamp, uploads_taken bigint",
        )
        .join(log_counts_df, "exec_date", "left")
        .join(store.run_status.read(), "exec_date", "left")
        .withColumn("logged_rows", F.expr("coalesce(count, 0)"))
        .select(
            "exec_date",
            "group_uuid",
            "logged_rows",
            "feed_received_at",
            "uploads_taken",
            "status",
        )
    )


def _get_noon_run_times(arrival_days: list[str]) -> list[RunTime]:
    """Return noon run times for each business day on which files arrived and for the following day."""
    days = {
        datetime.strptime(day, "%Y%m%d").replace(tzinfo=ZoneInfo(BUSINESS_ZONE))
        for day in arrival_days
    }
    return sorted(
        {RunTime.of(day + timedelta(hours=hours)) for day in days for hours in (12, 36)}
    )


def erase_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase snapshot and log rows of customers no longer in the feed, and count erased rows per table and day."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(dataset)
    store.customer_tags.replace_partitions(dataset.customer_tags)
    store.assignment_log.replace_partitions(
        dataset.assignment_log.withColumn("run_id", day_of_minute("create_datetime"))
    )
    departed_df = checkpoint_df(
        erasure.find_departed_customers(
            dataset.feature_feed, dataset.customer_tags, dataset.assignment_log
        )
    )

    for stale_dir in erasure.erase_customers(store, departed_df).stale:
        delete_scratch(spark, stale_dir)

    key_columns = ["table_name", "exec_date"]
    retained_counts_df = (
        _get_customer_ids_by_date(
            store.customer_tags.read(), store.assignment_log.read()
        )
        .groupBy(*key_columns)
        .count()
    )
    erased_counts_df = (
        _get_customer_ids_by_date(dataset.customer_tags, dataset.assignment_log)
        .join(
            broadcast_if_small(departed_df, departed_df.count()),
            "cust_uuid",
            "left_semi",
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("erased_rows"),
            F.count_distinct("cust_uuid").alias("erased_customers"),
        )
    )
    return (
        retained_counts_df.withColumnRenamed("count", "kept_rows")
        .join(erased_counts_df, key_columns, "full")
        .fillna(0)
    )


def _get_customer_ids_by_date(snapshots_df: DataFrame, log_df: DataFrame) -> DataFrame:
    log_ids_df = log_df.select(
        F.lit("assignment_log"), day_of_minute("create_datetime"), "cust_uuid"
    )
    return snapshots_df.selectExpr(
        "'customer_tags' AS table_name", "exec_date", "cust_uuid"
    ).union(log_ids_df)
