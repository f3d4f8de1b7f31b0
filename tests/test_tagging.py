"""Tests for deriving scores and tags from feed rows."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tagloom import schemas
from tagloom.feed_layout import (
    FEED_COLUMNS,
    FLAG_COLUMNS,
    SCORE_COLUMNS,
    TAG_NAMES,
    Feature,
    FieldKind,
)
from tagloom.functions.business_time import with_business_time
from tagloom.operators import scoring, tagging
from tagloom.operators.deliveries import RunTime
from tagloom.plans.daily import segment
from tests.builders import (
    MORNING,
    expected_rows,
    make_feed_df,
    make_groups_df,
    record,
    collect_rows,
    make_rules_df,
)


def test_feed_layout_matches_loaded_schema(sample):
    assert (
        sample.spark.read.parquet(sample.path("feature_feed")).dtypes
        == sample.feature_feed.dtypes
    )
    assert [
        len(names)
        for names in (FEED_COLUMNS, FLAG_COLUMNS, SCORE_COLUMNS, set(TAG_NAMES))
    ] == [74, 34, 28, 67]


def test_segment_assigns_tags_and_groups_end_to_end(spark, table):
    records = [
        record("c1", my_newparent="TRUE", p_cubecard="true", i_vip="H", my_foodie=700),
        record("c2", my_newparent="Y", i_vip="h", my_foodie=699),
        record("c3", my_newparent="false", p_cubecard="true", p_xyzcouponltd="false"),
        record("c4", my_newparent="1", p_cubecard="true", my_gaming=999),
        record("c5", p_cubecard="true", my_foodie=900),
    ]
    rules_df = make_rules_df(
        spark,
        MY_NEWPARENT=1000,
        P_CUBECARD_NA=1000,
        I_VIP=1000,
        P_XYZCouponLTD=1000,
        MY_FOODIE=700,
    )
    rules_df = rules_df.union(table(schemas.TAG_RULES, ("MY_GAMING", 1, False)))
    groups_df = make_groups_df(
        spark,
        g1=["MY_NEWPARENT", " MY_FOODIE"],
        g2=["MY_FOODIE", " MY_FOODIE", " P_CUBECARD_NA"],
        g3=[""],
    )

    assert collect_rows(
        segment(make_feed_df(spark, {MORNING: records}), rules_df, groups_df)
    ) == expected_rows(
        ("c1", ("I_VIP", "MY_FOODIE", "MY_NEWPARENT"), "g1", 2),
        ("c2", ("P_CUBECARD_NA",), "g2", 1),
        ("c3", ("P_XYZCouponLTD",), "", 0),
        ("c5", ("MY_FOODIE",), "g1", 1),
    )


def test_only_true_string_sets_flag_and_negated_flag_is_complement(table):
    expected_scores = {
        "true": 1000,
        "TrUe": 1000,
        "false": 0,
        " true": 0,
        "Y": 0,
        "1": 0,
        "ｔｒｕｅ": 0,
        "": 0,
        None: 0,
    }
    flags_df = table(
        "value string, flag string", *((value, value) for value in expected_scores)
    )
    scored_df = scoring.encode_flags(
        scoring.encode_negated_flags(flags_df, ["flag"]), ["flag"]
    )
    assert collect_rows(scored_df) == expected_rows(
        *((value, score, 1000 - score) for value, score in expected_scores.items())
    )


def test_zero_threshold_matches_false_flags_but_not_null_scores(spark):
    feed_df = make_feed_df(spark, {MORNING: [record("c", my_elderly="false")]})
    tagged_df = tagging.tag_customers(
        feed_df, make_rules_df(spark, MY_ELDERLY=0, MY_FOODIE=0)
    )
    assert collect_rows(tagged_df) == expected_rows(("c", ("MY_ELDERLY",)))


def test_tagging_supports_custom_features_and_id_column(spark, table):
    features = [
        Feature("O'NEIL", "last name", FieldKind.CATEGORY, ("O'Neil", "a\\b")),
        Feature("RICH", "cash", FieldKind.SCORE),
    ]
    people_df = table(
        "id string, `last name` string, cash int",
        ("p", "O'Neil", 1),
        ("p", None, 9),
        ("q", "a\\b", 4),
    )
    rules_df = make_rules_df(spark, **{"O'NEIL": 1, "RICH": 5})
    tagged_df = tagging.tag_customers(
        people_df, rules_df, features=features, id_column="id"
    )
    assert collect_rows(tagged_df) == expected_rows(
        ("p", ("O'NEIL", "RICH")), ("q", ("O'NEIL",))
    )


def test_bitmask_count_and_join_strategies_match(sample):
    feed_df = sample.feature_feed
    rules_df = sample.tag_rules
    joined_df = tagging.count_tag_hits(feed_df, rules_df, max_inline_rules=1)
    assert collect_rows(tagging.count_tag_hits(feed_df, rules_df)) == collect_rows(
        joined_df
    )
    assert collect_rows(
        tagging.tag_customers(feed_df.repartition(5), rules_df)
    ) == collect_rows(joined_df, "cust_uuid", "tags")


def test_raising_thresholds_never_adds_a_tag(sample):
    def collect_customer_tags(threshold_increase):
        rules_df = sample.tag_rules.withColumn(
            "threshold", F.col("threshold") + threshold_increase
        )
        return collect_rows(
            tagging.tag_customers(sample.feature_feed, rules_df).selectExpr(
                "cust_uuid", "explode(tags)"
            )
        )

    assert collect_customer_tags(40) < collect_customer_tags(0)


@pytest.mark.parametrize(
    ("instant", "minute"),
    [
        (datetime(2025, 1, 1, 15, 59, 59, 999999, UTC), "202501012359"),
        (datetime(2025, 1, 1, 16, 0, tzinfo=UTC), "202501020000"),
        (datetime(2025, 3, 8, 18, 30, tzinfo=UTC), "202503090230"),
        (datetime(2025, 3, 9, 2, 30, tzinfo=UTC), "202503091030"),
    ],
)
def test_business_time_ignores_session_time_zone(table, instant, minute):
    actual_df = with_business_time(table("at timestamp", (instant,)), "at")
    assert collect_rows(actual_df) == expected_rows((instant, minute[:8], minute))
    assert (RunTime.of(instant).minute, RunTime.of(instant).instant) == (
        minute,
        instant,
    )


def test_run_time_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        RunTime.of(datetime(2025, 1, 1))
