"""Predict the probability that a customer's group assignment changes in their next run.

A logistic regression combines the group's historical switch rates, overall and at the same tag overlap, with the
customer's own history up to that run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.analytics.run_history import customer_timeline_window
from tagloom.functions.tags import or_empty, tag_set
from tagloom.learning.logistic import LogisticModel
from tagloom.learning.profiles import is_held_out
from tagloom.scaling.scratch import checkpoint_df

# Pseudo-count used to smooth rates with few observations towards the group or global rate.
_PRIOR_WEIGHT = 20

_FEATURE_EXPRS = (
    "ln(group_rate / (1 - group_rate))",
    "ln(overlap_rate / (1 - overlap_rate))",
    "tag_overlap",
    "ln(1 + tag_count)",
    "CAST(just_switched AS int)",
    "earlier_switches / appearances",
)


def switch_history(assignment_log: DataFrame) -> DataFrame:
    """Return one row per customer and run with point-in-time features, a next-run `switched` label and `held_out`."""
    customer_tags = F.array_distinct(or_empty("cust_tags"))
    assignment = F.struct(
        "group_uuid",
        F.size(F.array_intersect(customer_tags, tag_set("group_tags"))).alias(
            "tag_overlap"
        ),
        F.size(customer_tags).alias("tag_count"),
    )
    window = customer_timeline_window()
    group = F.col("group_uuid")
    derived_columns = {
        "switched": F.lead(group).over(window) != group,
        "just_switched": F.coalesce(F.lag(group).over(window) != group, F.lit(False)),
        "appearances": F.row_number().over(window),
        "held_out": is_held_out(),
    }
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return checkpoint_df(
        assignment_log.filter("cust_uuid IS NOT NULL")
        .select("cust_uuid", "create_datetime", assignment.alias("assignment"))
        .groupBy("cust_uuid", "create_datetime")
        .agg(F.min("assignment").alias("assignment"))
        .select("cust_uuid", "create_datetime", "assignment.*")
        .withColumns(derived_columns)
        .withColumn(
            "earlier_switches", F.count_if("just_switched").over(cumulative_window)
        )
    )


def _training_rows(history: DataFrame) -> DataFrame:
    return history.filter("NOT held_out AND switched IS NOT NULL")


def switch_rates(history: DataFrame) -> DataFrame:
    """Compute smoothed switch rates (`group_rate`, `overlap_rate`) per group and `tag_overlap` on the training set."""
    train_df = _training_rows(history)
    global_rate = train_df.selectExpr(
        "(count_if(switched) + 1) / (count(*) + 2)"
    ).scalar()
    counts = train_df.groupBy("group_uuid", "tag_overlap").agg(
        F.count("*").alias("seen"), F.count_if("switched").alias("switches")
    )
    group_window = Window.partitionBy("group_uuid")
    totals = counts.withColumns(
        {
            f"group_{name}": F.sum(name).over(group_window)
            for name in ("seen", "switches")
        }
    )
    group_rate = (F.col("group_switches") + global_rate * _PRIOR_WEIGHT) / (
        F.col("group_seen") + _PRIOR_WEIGHT
    )
    return totals.withColumn("group_rate", group_rate).selectExpr(
        "group_uuid",
        "tag_overlap",
        "group_rate",
        f"(switches + group_rate * {_PRIOR_WEIGHT}) / (seen + {_PRIOR_WEIGHT}) AS overlap_rate",
    )


def _with_features(history: DataFrame, rates: DataFrame) -> DataFrame:
    joined = history.join(rates, ["group_uuid", "tag_overlap"], "left")
    return joined.withColumn("inputs", F.expr(f"array({', '.join(_FEATURE_EXPRS)})"))


def fit_switch_risk(history: DataFrame, rates: DataFrame) -> LogisticModel:
    """Fit the switch risk model on labelled rows, excluding held-out customers."""
    return LogisticModel.fit(
        _with_features(_training_rows(history), rates),
        "inputs",
        len(_FEATURE_EXPRS),
        "switched",
    )


def with_switch_risk(
    history: DataFrame, rates: DataFrame, model: LogisticModel
) -> DataFrame:
    """Return the predicted switch `risk` for each customer and run."""
    risk = model.probability("inputs").alias("risk")
    return _with_features(history, rates).select(
        "cust_uuid", "create_datetime", "switched", "held_out", risk
    )
