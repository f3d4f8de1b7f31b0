"""Group and customer history reports, and data quality checks, based on the assignment log."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagloom.analytics.periods import Calendar
from tagloom.feed_layout import OPT_OUT_TAGS
from tagloom.functions.business_time import business_day, day_of_minute
from tagloom.functions.tags import tag_set


def appearances(log_df: DataFrame) -> DataFrame:
    """Deduplicate the log to one row per run and non-null customer id, keeping the minimum `group_uuid`.

    Applied before every per-customer window, so that even the placeholder id has only one row per run.
    """
    identified_df = log_df.filter("cust_uuid IS NOT NULL")
    return identified_df.groupBy("cust_uuid", "create_datetime").agg(
        F.min("group_uuid").alias("group_uuid")
    )


def customer_timeline_window() -> WindowSpec:
    """Return a window partitioned by customer and ordered by run time."""
    return Window.partitionBy("cust_uuid").orderBy("create_datetime")


def _run_calendar(log_df: DataFrame) -> Calendar:
    return Calendar.of(log_df.filter("cust_uuid IS NOT NULL"), "create_datetime")


def group_size_trend(log_df: DataFrame) -> DataFrame:
    """Return zero-filled `customers`, their `share` of the run and `customers_change` per run and group."""
    sizes_df = appearances(log_df).groupBy("create_datetime", "group_uuid").count()
    return (
        _run_calendar(log_df)
        .trend(sizes_df, "group_uuid")
        .selectExpr(
            "create_datetime",
            "group_uuid",
            "count AS customers",
            "count / sum(count) OVER (PARTITION BY create_datetime) AS share",
            "change AS customers_change",
        )
    )


def group_migration(log_df: DataFrame) -> DataFrame:
    """Count `customers` per (`from_group`, `to_group`) transition between consecutive runs; null means absent."""
    run_calendar = _run_calendar(log_df)
    window = customer_timeline_window()
    run_no = F.col("period_no")
    adjacent_run_cols = {
        "came_from": F.when(
            F.lag(run_no).over(window) == run_no - 1, F.lag("group_uuid").over(window)
        ),
        "stays": F.lead(run_no).over(window).eqNullSafe(run_no + 1),
    }
    # Each row emits a transition into its own run, plus an exit if the customer is absent from the next run.
    transitions_expr = """stack(2, period_no, came_from, group_uuid, IF(stays, NULL, period_no + 1), group_uuid, NULL)
               AS (period_no, from_group, to_group)"""
    counts_df = (
        run_calendar.numbered(appearances(log_df))
        .withColumns(adjacent_run_cols)
        .selectExpr(transitions_expr)
        .filter("period_no > 0")
        .groupBy("period_no", "from_group", "to_group")
        .count()
    )
    return run_calendar.named(counts_df).selectExpr(
        "create_datetime", "from_group", "to_group", "count AS customers"
    )


def assignment_history(log_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer groups with `valid_from`, exclusive `valid_to` and `run_count`.

    A customer's absence from a run does not close the interval.
    """
    window = customer_timeline_window()
    numbered_df = appearances(log_df).withColumns(
        {
            "place": F.row_number().over(window),
            "total": F.count("*").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            "unchanged": F.lag("group_uuid")
            .over(window)
            .eqNullSafe(F.col("group_uuid")),
        }
    )
    return numbered_df.filter("NOT unchanged").select(
        "cust_uuid",
        "group_uuid",
        F.col("create_datetime").alias("valid_from"),
        F.lead("create_datetime").over(window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(window), F.col("total") + 1)
            - F.col("place")
        ).alias("run_count"),
    )


def group_retention(log_df: DataFrame) -> DataFrame:
    """Count customers continuously `retained` in their group per cohort (first run and group) and `runs_later`."""
    run_calendar = _run_calendar(log_df)
    window = customer_timeline_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cohort_cols = {
        "first_run": F.first("period_no").over(cumulative_window),
        "first_group": F.first("group_uuid").over(cumulative_window),
    }
    is_retained = (
        F.count_if(F.col("group_uuid") == F.col("first_group")).over(cumulative_window)
        == F.col("runs_later") + 1
    )
    # Retention is non-increasing, so sorting a cohort's counts in descending order gives its retention curve.
    curves_df = (
        run_calendar.numbered(appearances(log_df))
        .withColumns(cohort_cols)
        .withColumn("runs_later", F.col("period_no") - F.col("first_run"))
        .withColumn("unbroken", is_retained)
        .filter("unbroken")
        .groupBy("first_run", "first_group", "runs_later")
        .count()
        .groupBy("first_run", "first_group")
        .agg(F.sort_array(F.collect_list("count"), asc=False).alias("curve"))
    )
    cohorts_df = run_calendar.named(
        curves_df.withColumnRenamed("first_run", "period_no")
    )
    return cohorts_df.withColumn(
        "later", F.expr(f"explode(sequence(0, {run_calendar.count - 1} - period_no))")
    ).selectExpr(
        "create_datetime AS cohort_run",
        "first_group AS group_uuid",
        "CAST(later AS bigint) AS runs_later",
        "curve[0] AS cohort_size",
        "coalesce(get(curve, later), 0) AS retained",
    )


def verify_log(log_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Count duplicate rows, customers with conflicting groups and invalid assignments per run.

    An assignment is invalid if its group shares no tag with the customer, no longer exists or now has different tags.
    """
    current_groups_df = groups_df.select(
        "group_uuid", tag_set("tags").alias("present_tags")
    )
    normalized_df = log_df.withColumns(
        {"held": tag_set("cust_tags"), "listed": tag_set("group_tags")}
    )
    violation_conditions = {
        "unjustified_rows": "NOT arrays_overlap(held, listed)",
        "retired_rows": "present_tags IS NULL",
        "outdated_rows": "present_tags != listed",
    }
    return (
        normalized_df.join(current_groups_df, "group_uuid", "left")
        .withColumns(
            {
                name: F.expr(f"group_uuid != '' AND {condition}")
                for name, condition in violation_conditions.items()
            }
        )
        .groupBy("cust_uuid", "create_datetime")
        .agg(
            F.expr("count(*) AS log_rows"),
            F.expr("min(group_uuid) != max(group_uuid) AS conflicting"),
            *(F.count_if(name).alias(name) for name in violation_conditions),
        )
        .groupBy("create_datetime")
        .agg(
            F.expr("sum(log_rows) AS log_rows"),
            F.expr("sum(log_rows - 1) AS surplus_rows"),
            F.expr("count_if(conflicting) AS conflicting_customers"),
            *(F.sum(name).alias(name) for name in violation_conditions),
        )
    )


def opt_out_exposure(log_df: DataFrame) -> DataFrame:
    """Count distinct `customers` per run and group, and those logged as `opted_out` or blacklisted.

    Matching does not suppress opt-outs, so a campaign based only on assignments would wrongly contact these customers.
    """
    opted_out = F.bool_or(
        F.arrays_overlap(tag_set("cust_tags"), F.lit(list(OPT_OUT_TAGS)))
    )
    return (
        log_df.filter("cust_uuid IS NOT NULL AND group_uuid != ''")
        .groupBy("create_datetime", "group_uuid", "cust_uuid")
        .agg(opted_out.alias("opted_out"))
        .groupBy("create_datetime", "group_uuid")
        .agg(
            F.count("*").alias("customers"), F.count_if("opted_out").alias("opted_out")
        )
    )


def run_completeness(
    run_status_df: DataFrame,
    snapshots_df: DataFrame,
    log_df: DataFrame,
    feed_df: DataFrame,
) -> DataFrame:
    """Return the status, per-table row counts and a `verdict` on whether to rerun, for each day in any input."""
    counts_by_source = {
        "snapshot_rows": snapshots_df.groupBy("exec_date").count(),
        "log_rows": log_df.groupBy("create_datetime")
        .count()
        .withColumn("exec_date", day_of_minute("create_datetime")),
        "feed_rows": feed_df.groupBy("received_at")
        .count()
        .withColumn("exec_date", business_day("received_at")),
    }
    combined_df = run_status_df
    for name, counts_df in counts_by_source.items():
        combined_df = combined_df.unionByName(
            counts_df.selectExpr("exec_date", f"count AS {name}"),
            allowMissingColumns=True,
        )
    daily_df = combined_df.groupBy("exec_date").agg(
        F.max("status").alias("status"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts_by_source),
    )
    verdict_expr = """CASE WHEN status THEN 'complete' WHEN snapshot_rows + log_rows > 0 THEN 'half_written'
                      WHEN feed_rows > 0 THEN 'waiting' ELSE 'failed' END"""
    return daily_df.withColumn("verdict", F.expr(verdict_expr))
