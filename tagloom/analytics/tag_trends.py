"""Tag reach, co-occurrence and duration across daily snapshots. `days` lists the completed days in ascending order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.analytics.periods import Calendar
from tagloom.functions.tags import or_empty, tag_set
from tagloom.operators.snapshots import filter_by_days
from tagloom.scaling.cooccurrence import count_cooccurrences


def _customers_per_day(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.groupBy("exec_date").agg(F.count("*").alias("customers"))


def daily_reach(snapshots_df: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return zero-filled `holders`, their `share` of all customers and `holders_change` per day and tag."""
    snapshots_df = filter_by_days(snapshots_df, days)
    tag_counts_df = (
        snapshots_df.select("exec_date", F.explode(tag_set("tags")).alias("tag"))
        .groupBy("exec_date", "tag")
        .count()
    )
    return (
        Calendar.listed(snapshots_df.sparkSession, "exec_date", days)
        .trend(tag_counts_df, "tag")
        .join(_customers_per_day(snapshots_df), "exec_date")
        .selectExpr(
            "exec_date",
            "tag",
            "count AS holders",
            "count / customers AS share",
            "change AS holders_change",
        )
    )


def tag_cooccurrence(snapshots_df: DataFrame) -> DataFrame:
    """Return the co-occurrence count (`holders`) and `lift` relative to independence per day and tag pair."""
    pairs_df = count_cooccurrences(
        snapshots_df.withColumn("tags", tag_set("tags")), "tags", by="exec_date"
    )
    return pairs_df.join(_customers_per_day(snapshots_df), "exec_date").selectExpr(
        "exec_date",
        "item_a AS tag_a",
        "item_b AS tag_b",
        "both AS holders",
        "CAST(both AS double) * customers / (CAST(count_a AS double) * count_b) AS lift",
    )


def tag_holding_periods(snapshots_df: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return contiguous intervals per customer and tag, with `first_date`, `last_date`, `day_count` and `ongoing`.

    Tag arrays are diffed against those of adjacent days, so only interval boundaries are exploded into rows.
    """
    window = Window.partitionBy("cust_uuid").orderBy("period_no")

    def get_tags_absent_at_offset(offset: int) -> Column:
        is_adjacent = (
            F.lead("period_no", offset).over(window) == F.col("period_no") + offset
        )
        return F.array_except(
            "tags", or_empty(F.when(is_adjacent, F.lead("tags", offset).over(window)))
        )

    def get_interval_end_value(column: str) -> Column:
        next_boundary = F.lead(column).over(
            Window.partitionBy("cust_uuid", "tag").orderBy("period_no")
        )
        return F.when(F.col("is_end"), F.col(column)).otherwise(next_boundary)

    customer_tags_df = (
        filter_by_days(snapshots_df, days)
        .filter("cust_uuid IS NOT NULL")
        .withColumn("tags", tag_set("tags"))
    )
    return (
        Calendar.listed(snapshots_df.sparkSession, "exec_date", days)
        .numbered(customer_tags_df)
        .withColumns(
            {
                "starting": get_tags_absent_at_offset(-1),
                "ending": get_tags_absent_at_offset(1),
            }
        )
        .withColumn("tag", F.explode(F.array_union("starting", "ending")))
        .selectExpr(
            "*",
            "array_contains(starting, tag) AS is_start",
            "array_contains(ending, tag) AS is_end",
        )
        .withColumns(
            {
                "last_date": get_interval_end_value("exec_date"),
                "last_no": get_interval_end_value("period_no"),
            }
        )
        .filter("is_start")
        .selectExpr(
            "cust_uuid",
            "tag",
            "exec_date AS first_date",
            "last_date",
            "last_no - period_no + 1L AS day_count",
            f"last_no = {len(days) - 1} AS ongoing",
        )
    )
