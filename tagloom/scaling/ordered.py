"""Running aggregates per key that avoid shuffling all rows of a hot key to a single task.

The caller supplies a `bucket` expression that is non-decreasing in `order`: either a narrow range of a value that is
unique per key, or the bucket from `with_range_buckets`. Windows are partitioned by key and bucket. The aggregate of
preceding buckets is computed from one summary row per bucket and prepended to each window as an extra row.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.scaling.scratch import checkpoint_df

RANGE_BUCKET = "_slice"


def with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `RANGE_BUCKET`, which splits rows into roughly equal buckets even when a key or timestamp is skewed.

    Range boundaries are sampled and would differ between evaluations, so the result is checkpointed.
    """
    return checkpoint_df(
        df.repartitionByRange(*keys, *order).withColumn(
            RANGE_BUCKET, F.spark_partition_id()
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in `values` with that expression's last non-null value over the key's preceding rows."""

    def get_last_non_null(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*order)))

    return _aggregate_preceding(
        df,
        keys,
        bucket,
        order,
        values,
        get_last_non_null,
        lambda value: F.last(value, True),
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the key's preceding rows. A value of 1 gives zero-based row numbers."""
    totals = _aggregate_preceding(
        df, keys, bucket, order, {output_col: value.cast("bigint")}, F.sum, F.sum
    )
    return totals.fillna(0, [output_col])


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Mapping[str, Column],
    bucket_agg: Callable[[Column], Column],
    window_agg: Callable[[Column], Column],
) -> DataFrame:
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed = df.withColumns({**values, "_bucket": bucket, "_is_row": F.lit(True)})
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(bucket_agg(F.col(name)).alias(name) for name in values))
        .withColumns(
            {name: window_agg(F.col(name)).over(preceding_buckets) for name in values}
        )
        .withColumn("_is_row", F.lit(False))
    )
    return (
        bucketed.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: window_agg(F.col(name)).over(preceding_rows) for name in values}
        )
        .filter("_is_row")
        .drop("_bucket", "_is_row")
    )
