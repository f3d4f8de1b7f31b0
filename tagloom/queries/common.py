"""Shared helpers for loading query inputs and formatting results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tagloom.functions.tags import join_tags
from tagloom.operators.snapshots import get_latest_completed_snapshot
from tagloom.sources.dataset import Dataset

# Default run timestamp logged by queries. Fixed so that results are reproducible.
RUN_TIME = datetime(2025, 3, 15, 16, 30, tzinfo=UTC)


def get_latest_customers(dataset: Dataset) -> DataFrame:
    """Return `cust_uuid` and `tags` from the latest completed snapshot."""
    return get_latest_completed_snapshot(
        dataset.customer_tags, dataset.run_status
    ).drop("exec_date")


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert each array column to a comma-separated string, preserving element order."""
    return df.withColumns(
        {
            name: join_tags(name)
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        }
    )
