"""Replay stored tables through a streaming job in batches, for backfills or testing against known data."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tagloom.scaling.bounded import filter_by_values, list_periods
from tagloom.sources.store import Store

NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, *key_cols: str, instalments: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into unordered batches by hashing `key_cols`, so rows with the same key share a batch."""
    return [
        df.filter(F.pmod(F.xxhash64(*key_cols), F.lit(instalments)) == n)
        for n in range(instalments)
    ]


def in_order(
    df: DataFrame, period_col: str, instalments: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into ordered batches, each covering a contiguous range of whole periods."""
    periods = list_periods(df, period_col)
    bounds = (n * len(periods) // instalments for n in range(instalments + 1))
    return [
        filter_by_values(df, period_col, periods[start:end])
        for start, end in pairwise(bounds)
    ]


def replay(
    store: Store,
    writer_factory: Callable[..., DataStreamWriter],
    **inputs: Sequence[DataFrame],
) -> None:
    """Append one batch of each input to its landing folder in the store, process all available data, and repeat.

    `writer_factory` receives the file streams as keyword arguments named after `inputs`. The job restarts from its
    checkpoint on every iteration.
    """
    for instalments in zip(*inputs.values(), strict=True):
        streams = {}
        for name, batch_df in zip(inputs, instalments, strict=True):
            landing_path = store.path(f"inbox/{name}")
            batch_df.write.mode("append").parquet(landing_path)
            streams[name] = store.spark.readStream.schema(batch_df.schema).parquet(
                landing_path
            )
        writer_factory(**streams).trigger(availableNow=True).start().awaitTermination()
