"""Build campaigns from assignments: contact lists, control groups, and day-over-day changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.feed_layout import OPT_OUT_TAGS, PLACEHOLDER_ID
from tagloom.functions.text import strip
from tagloom.operators.matching import assign_groups
from tagloom.scaling.scratch import checkpoint_df

# Rank each group's customers within 2 ** _RANGE_BITS hash ranges, so no single task sorts a whole group.
_RANGE_BITS = 12


def build_campaign_list(customers_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return `cust_uuid`, `group_uuid` and a `suppressed` reason for customers who must not or cannot be contacted.

    The first applicable reason is used, in this order: 'no_id', 'opted_out', 'no_group', 'no_copy'.
    """
    copy_status_df = groups_df.select(
        "group_uuid", (strip("marketing_copy") != "").alias("has_copy")
    )
    suppression_reason = (
        F.when(
            F.col("cust_uuid").isNull() | (F.col("cust_uuid") == PLACEHOLDER_ID),
            "no_id",
        )
        .when(F.exists("tags", lambda tag: strip(tag).isin(*OPT_OUT_TAGS)), "opted_out")
        .when(F.col("tag_overlap") == 0, "no_group")
        .when(F.expr("has_copy IS NOT TRUE"), "no_copy")
    )
    assignments_df = assign_groups(customers_df, groups_df).join(
        copy_status_df, "group_uuid", "left"
    )
    return assignments_df.select(
        "cust_uuid", "group_uuid", suppression_reason.alias("suppressed")
    )


def diff_assignments(previous_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two daily assignment snapshots, excluding null ids."""
    old_df = previous_df.filter("cust_uuid IS NOT NULL").selectExpr(
        "cust_uuid", "group_uuid AS previous_group"
    )
    new_df = latest_df.filter("cust_uuid IS NOT NULL").selectExpr(
        "cust_uuid", "group_uuid AS new_group"
    )
    kind_sql = "CASE WHEN previous_group IS NULL THEN 'insert' WHEN new_group IS NULL THEN 'delete' ELSE 'update' END"
    changed_df = old_df.join(new_df, "cust_uuid", "full").filter(
        "previous_group IS DISTINCT FROM new_group"
    )
    return changed_df.selectExpr(
        "cust_uuid", f"{kind_sql} AS change_kind", "previous_group", "new_group"
    )


def split_control_group(
    assignments_df: DataFrame, one_in_n: int = 10, seed: str = "control"
) -> DataFrame:
    """Assign exactly 1 / `one_in_n` of each group, rounded down, to the 'control' `arm` and the rest to 'treatment'.

    Customers with the smallest hash of `seed` and id are held out, so the split is deterministic and independent of
    tags, id order and partitioning. Cumulative counts give each hash range its rank offset within the group.
    """
    hashed_df = checkpoint_df(
        assignments_df.select(
            "cust_uuid",
            "group_uuid",
            F.xxhash64(F.lit(seed), "cust_uuid").alias("draw"),
        )
    ).withColumn("hash_range", F.shiftright("draw", 64 - _RANGE_BITS))

    group_window = Window.partitionBy("group_uuid")
    range_offsets_df = (
        hashed_df.groupBy("group_uuid", "hash_range")
        .count()
        .withColumn("group_size", F.sum("count").over(group_window))
        .withColumn(
            "before",
            F.sum("count").over(group_window.orderBy("hash_range")) - F.col("count"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("group_uuid", "hash_range").orderBy("draw", "cust_uuid")
    )
    arm = F.when(
        F.col("before") + rank <= F.expr(f"group_size DIV {one_in_n}"), "control"
    ).otherwise("treatment")
    joined_df = hashed_df.join(range_offsets_df, ["group_uuid", "hash_range"])
    return joined_df.select("cust_uuid", "group_uuid", "group_size", arm.alias("arm"))
