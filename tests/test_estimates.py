"""Tests that compare sketches and approximate aggregates with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from tagloom.analytics import feed_quality, reach
from tagloom.analytics.thresholds import PERCENTILES
from tagloom.feed_layout import SCORE_COLUMNS
from tagloom.queries import feed_reports, history
from tests.builders import normalize_tag_set, collect_rows


@pytest.fixture(params=["medium", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def records(df):
    return df.toArrow().to_pylist()


def test_quantiles_match_nearest_rank_values(data):
    score_values = defaultdict(list)
    for row in records(data.feature_feed):
        for column in SCORE_COLUMNS:
            score_values[row["received_at"], column] += (
                [] if row[column] is None else [row[column]]
            )
    expected = Counter(
        (
            *key,
            percentile,
            len(values),
            (
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                if values
                else None
            ),
        )
        for key, values in score_values.items()
        for percentile in PERCENTILES
    )
    assert (
        collect_rows(feed_reports.approx_score_quantiles(data.spark, data.folder))
        == expected
    )


def test_group_reach_is_within_five_percent_at_every_grouping_level(data):
    ids_by_group_day = defaultdict(list)
    for row in records(data.assignment_log.filter("cust_uuid IS NOT NULL")):
        for group in (row["group_uuid"], None):
            for day in (row["create_datetime"][:8], None):
                ids_by_group_day[group, day].append(row["cust_uuid"])
    actual = history.approx_group_reach(data.spark, data.folder).collect()
    assert len(actual) == len(ids_by_group_day)
    assert {row[:2]: row[2:] for row in actual} == {
        key: (len(ids), about(len(set(ids)))) for key, ids in ids_by_group_day.items()
    }


def test_tag_list_reach_is_within_five_percent(data):
    ids_by_tag = defaultdict(set)
    for row in records(
        data.customer_tags.join(data.run_status.filter("status"), "exec_date").dropna()
    ):
        for tag in normalize_tag_set(row["tags"]):
            ids_by_tag[tag].add(row["cust_uuid"])
    tags_by_group = {
        row["group_uuid"]: normalize_tag_set(row["tags"])
        for row in records(data.marketing_groups)
    }
    expected = {
        g: (len(tags), about(len(set().union(*(ids_by_tag[t] for t in tags)))))
        for g, tags in tags_by_group.items()
    }
    assert {
        row[0]: row[1:]
        for row in history.approx_tag_list_reach(data.spark, data.folder).collect()
    } == expected


def test_sketches_have_bounded_size_and_support_date_range_queries(spark, table):
    snapshots_df = spark.range(300_000).selectExpr(
        "string(id) AS cust_uuid",
        "array(IF(id % 2 = 0, 'A', ' A'), 'B') AS tags",
        "string(id DIV 100000) AS exec_date",
    )
    sketches_df = reach.tag_sketches(snapshots_df)
    assert sketches_df.selectExpr(
        "count(*) = 6 AND max(length(sketch)) < 17000"
    ).first()[0]
    tag_lists_df = table("name string, tags array<string>", ("x", ["A", "B"]))
    reach_df = reach.tag_list_reach(
        sketches_df, tag_lists_df, "name", first_day="1", last_day="1"
    )
    assert reach_df.first().reach == about(100_000)


def test_frequent_ids_are_found_with_their_counts(data):
    id_counts = Counter(row["identifier_id"] for row in records(data.feature_feed))
    expected = {
        identifier: count
        for identifier, count in id_counts.items()
        if count > 0.0015 * id_counts.total()
    }
    assert (
        dict(feed_reports.frequent_feed_ids(data.spark, data.folder).collect())
        == expected
    )


def test_finds_id_just_above_frequency_threshold_among_rare_ids(spark):
    id_expr = "CASE WHEN id % 450 = 0 THEN 'runaway' WHEN id % 1100 = 1 THEN 'modest' WHEN id % 3 > 0 THEN string(id) END"
    feed_df = spark.range(0, 198_000, 1, 6).selectExpr(f"{id_expr} AS identifier_id")
    assert dict(feed_quality.find_frequent_ids(feed_df).collect()) == {
        "runaway": 440,
        None: 65_500,
    }
