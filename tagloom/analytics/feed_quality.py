"""Data quality checks on the loaded feed, for issues that would silently produce incorrect tags during scoring."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.feed_layout import (
    FEATURES,
    FEED_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMN,
    MAX_SCORE,
    SCORE_COLUMNS,
    SCORE_TAGS,
)
from tagloom.functions.quoting import sql_array, sql_text, sql_texts
from tagloom.operators.scoring import score_sql, equals_ignore_case_sql
from tagloom.operators.tagging import TagBitmask
from tagloom.scaling.bounded import MAX_BROADCAST_KEYS
from tagloom.scaling.scratch import checkpoint_df
from tagloom.scaling.skew import salted_join, build_hot_key_condition

# Ten bins for valid scores, one for out-of-range scores and one for nulls.
_NUM_DRIFT_BINS = 12


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and invalid value counts for each delivery and feed column.

    Invalid values (`odd_count`) are non-boolean flags and out-of-range scores. Each column type is scanned separately
    so that high-cardinality ids do not degrade map-side aggregation of the low-cardinality columns.
    """
    other_columns = [
        column
        for column in FEED_COLUMNS
        if column not in (ID_COLUMN, *FLAG_COLUMNS, *SCORE_COLUMNS)
    ]
    profiles = [
        _profile(feed, [ID_COLUMN], is_odd="false"),
        _profile(
            feed,
            FLAG_COLUMNS,
            is_odd=f"NOT ({equals_ignore_case_sql('value', 'true')} OR {equals_ignore_case_sql('value', 'false')})",
        ),
        _profile(feed, SCORE_COLUMNS, is_odd=f"value < 0 OR value > {MAX_SCORE}"),
        _profile(feed, other_columns, is_odd="false"),
    ]
    return reduce(DataFrame.unionByName, profiles)


def _profile(feed: DataFrame, columns: Sequence[str], is_odd: str) -> DataFrame:
    unpivoted = feed.selectExpr(
        "received_at", f"posexplode({sql_array(columns)}) AS (place, value)"
    )
    column_name = F.expr(f"{sql_texts(columns)}[place] AS column_name")
    return (
        unpivoted.groupBy("received_at", "place", "value")
        .count()
        .groupBy("received_at", column_name)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"sum(IF({is_odd}, count, 0)) AS odd_count"),
        )
    )


def find_conflicting_rows(
    feed: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """The ids with several rows in one delivery: how many, how many differ, and the `conflicting_columns`, ascending.

    Null is a value like any other. Ids are counted on their own first, so that only the rows of repeated ones are
    compared, and equal rows are folded before their cells are.
    """
    keys = ["received_at", ID_COLUMN]
    columns = sorted(column for column in FEED_COLUMNS if column != ID_COLUMN)
    duplicate_keys = checkpoint_df(
        feed.groupBy(*keys)
        .count()
        .filter("count > 1")
        .select(F.xxhash64(*keys).alias("digest"))
    )
    df = feed.withColumn("digest", F.xxhash64(*keys))
    if duplicate_keys.count() <= max_broadcast_ids:
        df = df.join(F.broadcast(duplicate_keys), "digest", "left_semi")
    else:
        df = salted_join(df, duplicate_keys, ["digest"], "left_semi")

    conflict_template = "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))"
    conflict_exprs = (
        f"IF({conflict_template.format(name)}, {sql_text(name)}, NULL)"
        for name in columns
    )
    return (
        df.groupBy(*keys, *columns)
        .count()
        .groupBy(*keys)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS distinct_rows"),
            F.expr(
                f"concat_ws(',', {', '.join(conflict_exprs)}) AS conflicting_columns"
            ),
        )
        .filter("row_count > 1")
    )


def score_changes(feed: DataFrame) -> DataFrame:
    """Return scores that changed since each customer's previous delivery, ignoring changes to or from null.

    A customer's score in a delivery is the maximum over their rows. Boolean scores are bit-packed for the shuffle.
    """
    flag_conditions = {
        feature.tag: f"{score_sql(feature)} > 0"
        for feature in FEATURES
        if feature.tag not in SCORE_TAGS
    }
    tags = [*sorted(flag_conditions), *SCORE_TAGS]
    numeric_scores = F.expr(
        f"array({', '.join(f'max({column})' for column in SCORE_COLUMNS)}) AS numbers"
    )
    scores = F.struct(
        F.array(*TagBitmask(flag_conditions).aggregates()).alias("words"),
        numeric_scores,
    )

    def extract_score_sql(scores_col: str) -> str:
        bit = TagBitmask.bit_sql(f"{scores_col}.words", "place")
        return f"IF(place < {len(flag_conditions)}, {bit} * {MAX_SCORE}L, {scores_col}.numbers[place - {len(flag_conditions)}])"

    return (
        feed.filter(F.col(ID_COLUMN).isNotNull())
        .groupBy(F.col(ID_COLUMN).alias("cust_uuid"), "received_at")
        .agg(scores.alias("scores"))
        .withColumn(
            "previous",
            F.lag("scores").over(
                Window.partitionBy("cust_uuid").orderBy("received_at")
            ),
        )
        .withColumn("place", F.expr(f"explode(sequence(0, {len(tags) - 1}))"))
        .selectExpr(
            "cust_uuid",
            "received_at",
            f"{sql_texts(tags)}[place] AS tag_name",
            f"{extract_score_sql('previous')} AS previous_score",
            f"{extract_score_sql('scores')} AS new_score",
        )
        .filter("previous_score != new_score")
    )


def score_drift(feed: DataFrame) -> DataFrame:
    """Compute each score's population `stability_index` (PSI) against the previous delivery; 0 means no drift.

    Add-one smoothing keeps the logarithm defined for empty bins.
    """
    bin_sql = f"""CASE WHEN value IS NULL THEN 11 WHEN value < 0 OR value > {MAX_SCORE} THEN 10
                      ELSE least(value DIV {MAX_SCORE // 10}, 9) END AS bin"""
    share_exprs = (
        f"(sum(IF(bin = {n}, count, 0)) + 1) / (sum(count) + {_NUM_DRIFT_BINS})"
        for n in range(_NUM_DRIFT_BINS)
    )
    psi_sql = "aggregate(zip_with(shares, before, (p, q) -> (p - q) * ln(p / q)), 0D, (total, term) -> total + term)"
    return (
        feed.selectExpr(
            "received_at", f"posexplode({sql_array(SCORE_COLUMNS)}) AS (place, value)"
        )
        .groupBy("received_at", "place", F.expr(bin_sql))
        .count()
        .groupBy("received_at", "place")
        .agg(F.expr(f"array({', '.join(share_exprs)}) AS shares"))
        .withColumn(
            "before",
            F.lag("shares").over(Window.partitionBy("place").orderBy("received_at")),
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "received_at",
            f"{sql_texts(SCORE_COLUMNS)}[place] AS score_name",
            f"{psi_sql} AS stability_index",
        )
    )


def find_frequent_ids(feed: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find ids, including null, that account for more than `min_share` of feed rows, with their `estimated_rows`.

    Only the few hot key candidates from a frequency summary are counted individually; all other ids share one count.
    """
    candidate_id = F.when(
        build_hot_key_condition(feed, [ID_COLUMN], min_share), F.struct(ID_COLUMN)
    )
    id_counts = feed.groupBy(candidate_id.alias("id")).count()
    summary = id_counts.selectExpr(
        "sum(count) AS total", "collect_list(struct(id, count)) AS counts"
    )
    return (
        summary.selectExpr("total", "inline(counts)")
        .filter(f"id IS NOT NULL AND count > total * {min_share}D")
        .selectExpr(f"id.{ID_COLUMN}", "count AS estimated_rows")
    )
