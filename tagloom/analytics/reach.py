"""Approximate distinct customer counts (reach) from HyperLogLog sketches, mergeable across days, tags and groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.business_time import day_of_minute
from tagloom.functions.tags import tag_set
from tagloom.functions.text import strip

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def _with_customer_hash(df: DataFrame) -> DataFrame:
    # Hash the id because HLL sketches ignore empty strings.
    return df.filter("cust_uuid IS NOT NULL").withColumn(
        "customer", F.xxhash64("cust_uuid")
    )


def _sketch() -> Column:
    return F.hll_sketch_agg("customer", SKETCH_BITS).alias("sketch")


def _merged_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch", True))


def group_reach(log_df: DataFrame) -> DataFrame:
    """Return `log_rows` and approximate distinct `customers` per group and `log_date`; null keys mark cube totals."""
    daily_grouped = _with_customer_hash(log_df).groupBy(
        "group_uuid", day_of_minute("create_datetime").alias("log_date")
    )
    return (
        daily_grouped.agg(F.count("*").alias("log_rows"), _sketch())
        .cube("group_uuid", "log_date")
        .agg(F.sum("log_rows").alias("log_rows"), _merged_estimate().alias("customers"))
    )


def tag_sketches(snapshots_df: DataFrame) -> DataFrame:
    """Build an HLL `sketch` of customers per `tag` and `exec_date`."""
    exploded_df = _with_customer_hash(snapshots_df).select(
        "exec_date", "customer", F.explode("tags").alias("entry")
    )
    # Sketches ignore duplicates, so tags can be trimmed once per distinct raw value instead of once per customer.
    raw_sketches_df = (
        exploded_df.groupBy("exec_date", "entry")
        .agg(_sketch())
        .withColumn("tag", F.explode(F.array(strip("entry"))))
    )
    return (
        raw_sketches_df.filter("tag != ''")
        .groupBy("exec_date", "tag")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
    )


def tag_list_reach(
    sketches_df: DataFrame,
    tag_lists_df: DataFrame,
    key_col: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Return each key's `tag_count` and `reach`, the estimated customers with any of its `tags` in the date range."""
    if first_day is not None:
        sketches_df = sketches_df.filter(F.col("exec_date") >= first_day)
    if last_day is not None:
        sketches_df = sketches_df.filter(F.col("exec_date") <= last_day)
    per_tag_df = sketches_df.groupBy("tag").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    exploded_df = tag_lists_df.select(
        key_col, F.explode_outer(tag_set("tags")).alias("tag")
    )
    return (
        exploded_df.join(per_tag_df, "tag", "left")
        .groupBy(key_col)
        .agg(F.count("tag").alias("tag_count"), _merged_estimate().alias("reach"))
    )
