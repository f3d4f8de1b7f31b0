"""Helpers for moving small datasets, such as a list of dates, between DataFrames and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of values to inline in a filter, where they can be pushed down to the scan.
MAX_LITERALS = 1_000

# Broadcasting this many short keys takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return None if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    return collected if len(collected) <= limit else None


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a table of short keys if its known `row_count` is small. Spark only has an estimate."""
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def list_periods(rows: DataFrame, period: Column | str) -> list:
    """Return the distinct non-null days or delivery times in ascending order, for jobs that write one partition each.

    Like the partition count, the result grows with the time span rather than the number of customers.
    """
    return sorted(rows.select(period).dropna().distinct().toArrow()[0].to_pylist())


def filter_by_values(rows: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose `column` is in `values`. Short lists push down an IN filter; long lists, their min/max range."""
    values = list(values)
    if len(values) <= MAX_LITERALS:
        return rows.where(F.col(column).isin(values))
    values_df = create_local_df(
        rows.sparkSession, zip(values), rows.select(column).schema
    )
    in_range = rows.where(F.col(column).between(min(values), max(values)))
    return in_range.join(
        broadcast_if_small(values_df, len(values)), column, "left_semi"
    ).select(*rows.columns)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its exact size and can scan it without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
