"""List and filter feed deliveries. Each delivery is a full customer export, identified by its ingestion time."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.business_time import BUSINESS_ZONE
from tagloom.scaling.bounded import (
    filter_by_values,
    broadcast_if_small,
    list_periods,
    create_local_df,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True, order=True)
class RunTime:
    """The timestamp of a delivery or run, in microseconds since the epoch."""

    micros: int

    @classmethod
    def of(cls, timestamp: datetime) -> "RunTime":
        """Create a `RunTime` from a datetime, which must be timezone-aware."""
        if timestamp.utcoffset() is None:
            raise ValueError(f"The run time {timestamp} needs a time zone.")
        return cls((timestamp - _EPOCH) // timedelta(microseconds=1))

    @property
    def instant(self) -> datetime:
        """The timestamp as a UTC datetime."""
        return _EPOCH + timedelta(microseconds=self.micros)

    @property
    def minute(self) -> str:
        """The timestamp in the business time zone, formatted as yyyyMMddHHmm."""
        return f"{self.instant.astimezone(ZoneInfo(BUSINESS_ZONE)):%Y%m%d%H%M}"

    @property
    def day(self) -> str:
        """The date in the business time zone, formatted as yyyyMMdd."""
        return self.minute[:8]


def list_deliveries(feed_df: DataFrame) -> list[RunTime]:
    """List the deliveries in a table with a `received_at` column, oldest first."""
    return [
        RunTime(micros)
        for micros in list_periods(
            feed_df, F.unix_micros("received_at").alias("micros")
        )
    ]


def get_latest_delivery_per_day(deliveries: Iterable[RunTime]) -> list[RunTime]:
    """Return the latest delivery of each business day, oldest first."""
    return list({delivery.day: delivery for delivery in sorted(deliveries)}.values())


def filter_by_deliveries(df: DataFrame, deliveries: Iterable[RunTime]) -> DataFrame:
    """Filter to rows from the given deliveries. The predicate is pushed down to the scan."""
    return filter_by_values(
        df, "received_at", (delivery.instant for delivery in deliveries)
    )


def with_delivery_dates(df: DataFrame, deliveries: Iterable[RunTime]) -> DataFrame:
    """Filter to rows from the given deliveries and add each delivery's `exec_date` and `create_datetime`."""
    date_rows = [
        (delivery.instant, delivery.day, delivery.minute) for delivery in deliveries
    ]
    schema = "received_at timestamp, exec_date string, create_datetime string"
    return df.join(
        broadcast_if_small(
            create_local_df(df.sparkSession, date_rows, schema), len(date_rows)
        ),
        "received_at",
    )


def filter_final_deliveries(feed_df: DataFrame) -> DataFrame:
    """Filter the feed to rows from the latest delivery of each business day."""
    return filter_by_deliveries(
        feed_df, get_latest_delivery_per_day(list_deliveries(feed_df))
    )
