"""Business days and minutes, which follow the bank's clock whatever the machine's or the session's time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUSINESS_ZONE = "Asia/Taipei"

MICROS_PER_SECOND = 1_000_000
MINUTE = 60 * MICROS_PER_SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def business_minute(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """The local minute as yyyyMMddHHmm.

    `date_format` would pass through the session's zone and move any time that falls in its daylight-saving gap.
    """
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(instant),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.translate(F.substring(local.cast("string"), 1, 16), "-: ", "")


def business_day(instant: Column | str, zone: str = BUSINESS_ZONE) -> Column:
    """The local date as yyyyMMdd."""
    return day_of_minute(business_minute(instant, zone))


def day_of_minute(minute: Column | str) -> Column:
    """The yyyyMMdd part of a yyyyMMddHHmm text."""
    return F.substring(minute, 1, 8)


def add_micros(instant: Column | str, micros: int) -> Column:
    """The instant `micros` microseconds later."""
    return F.timestamp_micros(F.unix_micros(instant) + micros)


def time_bucket_start(instant: Column | str, width: int) -> Column:
    """The start, in microseconds since the epoch, of the slot of `width` microseconds that holds the instant."""
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(width))


def with_business_time(
    rows: DataFrame, instant: Column | str, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Add the business day (`exec_date`) and minute (`create_datetime`) of an instant."""
    minute = business_minute(instant, zone)
    return rows.withColumns(
        {"exec_date": day_of_minute(minute), "create_datetime": minute}
    )
