"""Check the physical plans of performance-critical queries for scans, shuffles, filter pushdown and column pruning."""

import re

import pytest

from tagloom.plans.daily import segment
from tagloom.queries import (
    catalogue,
    feed,
    feed_reports,
    group_edits,
    history,
    segmentation,
)


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_segmentation_uses_one_scan_one_column_pruned_shuffle_and_no_join(sample):
    segmented_df = segment(
        sample.feature_feed, sample.tag_rules, sample.marketing_groups
    ).filter("group_uuid != ''")
    operators = [
        node
        for node in nodes(segmented_df)
        if node not in ("Project", "Filter", "AdaptiveSparkPlan")
    ]
    assert operators == [
        "Scan",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "ArrowEvalPython",
    ]
    assert "my_wealthlevel" not in get_query_plan(segmented_df)


@pytest.mark.parametrize(
    "query",
    [
        feed.apply_thresholds,
        feed.read_feature_feed,
        segmentation.score_group_pairs,
        catalogue.top_groups_per_customer,
    ],
    ids=lambda query: query.__name__,
)
def test_row_wise_queries_do_not_shuffle(sample, query):
    assert "Exchange" not in nodes(query(sample.spark, sample.folder))


def test_apply_thresholds_scans_feed_once(sample):
    assert (
        get_query_plan(feed.apply_thresholds(sample.spark, sample.folder)).count(
            "feature_feed.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (segmentation.latest_completed_snapshot, "EqualTo(exec_date,"),
        (history.tag_spells, "In(exec_date"),
        (group_edits.filter_upload_events, "EqualTo(proto_payload.method_name,"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_filters_are_pushed_down_to_scan(sample, query, pushed):
    assert pushed in "".join(
        re.findall(
            r"PushedFilters: .*", get_query_plan(query(sample.spark, sample.folder))
        )
    )


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (history.group_migration, "tags"),
        (history.run_completeness, "cust_uuid"),
        (feed_reports.score_drift, "identifier_id"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_unused_columns_are_pruned(sample, query, unused):
    assert unused not in "".join(
        re.findall(
            r"ReadSchema: .*", get_query_plan(query(sample.spark, sample.folder))
        )
    )
