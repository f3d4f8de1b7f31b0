"""Threshold tuning reports: score distributions, threshold sweeps and the impact on group assignments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.feed_layout import ID_COLUMN, MAX_SCORE, SCORE_COLUMNS, SCORE_TAGS
from tagloom.functions.business_time import business_day
from tagloom.functions.quoting import sql_array, sql_texts
from tagloom.operators.deliveries import filter_final_deliveries
from tagloom.operators.matching import GroupMatcher
from tagloom.operators.tagging import (
    TagBitmask,
    build_threshold_conditions,
    get_min_thresholds,
    usable_rules,
)
from tagloom.scaling.bounded import create_local_df
from tagloom.scaling.ordered import with_exclusive_cumsum
from tagloom.scaling.scratch import checkpoint_df

PERCENTILES = (1, 25, 50, 75, 90, 99)


def _customer_values(feed_df: DataFrame) -> DataFrame:
    """Return each customer's maximum `value` (or null) per delivery and score; `place` is the score column index."""
    max_scores = F.expr(
        f"array({', '.join(f'max({column})' for column in SCORE_COLUMNS)}) AS greatest"
    )
    customers_df = (
        feed_df.filter(F.col(ID_COLUMN).isNotNull())
        .groupBy("received_at", ID_COLUMN)
        .agg(max_scores)
    )
    return customers_df.selectExpr(
        "received_at", "posexplode(greatest) AS (place, value)"
    )


def _distribution(values_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the `count`, number of smaller values (`below`) and key total (`value_count`) per key and `value`.

    Scores have about a thousand distinct values, so exact counts reduce the data more on the map side than a sketch.
    """
    counts_df = checkpoint_df(
        values_df.groupBy(*key_cols, "value").agg(F.count("value").alias("count"))
    )
    cumulative_df = with_exclusive_cumsum(
        counts_df,
        key_cols,
        F.shiftright("value", 20),
        ["value"],
        "below",
        F.col("count"),
    )
    return cumulative_df.join(
        counts_df.groupBy(*key_cols).agg(F.sum("count").alias("value_count")),
        list(key_cols),
    )


def score_quantiles(
    feed_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the nearest-rank quantile as `estimate` per delivery, score and `percentile`."""
    values_df = feed_df.selectExpr(
        "received_at", f"posexplode({sql_array(SCORE_COLUMNS)}) AS (place, value)"
    )
    score_name = F.expr(f"{sql_texts(SCORE_COLUMNS)}[place] AS score_name")
    return (
        _distribution(values_df, ["received_at", "place"])
        .withColumn(
            "percentile", F.explode(F.lit(list(percentiles)).cast("array<bigint>"))
        )
        .groupBy("received_at", score_name, "percentile", "value_count")
        .agg(
            F.expr(
                "min(IF(100 * (below + count) >= percentile * value_count, value, NULL)) AS estimate"
            )
        )
    )


def threshold_sweep(feed_df: DataFrame, step: int = 50) -> DataFrame:
    """Count `scored` and `passing` customers per delivery, score and `threshold` from 0 to 1000."""
    score_bucket = F.expr(
        f"IF(value < 0, -1, IF(value > {MAX_SCORE}, {MAX_SCORE}, value) DIV {step}) AS steps"
    )
    return (
        _customer_values(feed_df)
        .groupBy("received_at", "place", score_bucket)
        .count()
        .withColumn(
            "threshold", F.expr(f"explode(sequence(0L, {MAX_SCORE}L, {step}L))")
        )
        .groupBy(
            "received_at",
            F.expr(f"{sql_texts(SCORE_TAGS)}[place] AS tag_name"),
            "threshold",
        )
        .agg(
            F.expr("sum(IF(steps IS NULL, 0, count)) AS scored"),
            F.expr(f"sum(IF(steps * {step} >= threshold, count, 0)) AS passing"),
        )
    )


def calibrate_thresholds(
    feed_df: DataFrame, rules_df: DataFrame, top_percent: int = 10
) -> DataFrame:
    """Return each score's current threshold and the highest one that at least `top_percent` percent of values meet.

    Uses each customer's maximum value per delivery, pooled across all deliveries.
    """
    meets_target = f"100 * (value_count - below) >= {top_percent} * value_count"
    proposed_df = (
        _distribution(_customer_values(feed_df), ["place"])
        .filter(meets_target)
        .groupBy("place", "value_count")
        .agg(
            F.max("value").alias("proposed_threshold"),
            F.expr("min(value_count - below) AS passing"),
        )
    )
    current_df = (
        usable_rules(rules_df)
        .groupBy("tag_name")
        .agg(F.min("threshold").alias("current_threshold"))
    )
    score_tags_df = create_local_df(
        feed_df.sparkSession, enumerate(SCORE_TAGS), "place int, tag_name string"
    )
    report_df = score_tags_df.join(proposed_df, "place", "left").join(
        current_df, "tag_name", "left"
    )
    return report_df.drop("place").fillna(0, ["value_count", "passing"])


def threshold_change_impact(
    feed_df: DataFrame, rules_df: DataFrame, groups_df: DataFrame, raise_by: int = 50
) -> DataFrame:
    """Count `customers` per day and (`from_group`, `to_group`) transition if numeric score thresholds are raised.

    The group is null for a customer without tags. Both rule sets are evaluated in a single pass over the feed.
    """
    current_thresholds = get_min_thresholds(rules_df)
    raised_thresholds = {
        tag: threshold + raise_by * (tag in SCORE_TAGS)
        for tag, threshold in current_thresholds.items()
    }
    scenarios = {
        "from_group": TagBitmask(
            build_threshold_conditions(current_thresholds), "stored"
        ),
        "to_group": TagBitmask(build_threshold_conditions(raised_thresholds), "raised"),
    }
    customers_df = (
        filter_final_deliveries(feed_df)
        .groupBy("received_at", F.col(ID_COLUMN).alias("cust_uuid"))
        .agg(
            *(
                agg_expr
                for bitmask in scenarios.values()
                for agg_expr in bitmask.aggregates()
            )
        )
    )
    matcher = GroupMatcher(groups_df)
    for name, bitmask in scenarios.items():
        assigned_df = matcher.assign(customers_df.withColumn("tags", bitmask.tags()))
        customers_df = assigned_df.withColumn(
            name, F.when(bitmask.any_set(), F.col("group_uuid"))
        )
    return (
        customers_df.filter("coalesce(from_group, to_group) IS NOT NULL")
        .groupBy("received_at", *scenarios)
        .count()
        .select(
            business_day("received_at").alias("exec_date"),
            *scenarios,
            F.col("count").alias("customers"),
        )
    )
