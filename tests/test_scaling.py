"""Tests that the operators for large, skewed data match their plain Spark equivalents."""

from collections import Counter
from itertools import combinations, pairwise
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagloom.analytics.feed_quality import find_conflicting_rows
from tagloom.analytics.run_history import group_migration
from tagloom.operators.snapshots import (
    list_completed_days,
    filter_completed_snapshots,
    filter_by_days,
)
from tagloom.queries import group_edits, group_edits_sql
from tagloom.scaling import cooccurrence
from tagloom.scaling.bounded import MAX_BROADCAST_KEYS, collect_if_small
from tagloom.scaling.components import connected_components
from tagloom.scaling.ordered import (
    RANGE_BUCKET,
    with_range_buckets,
    with_previous,
    with_exclusive_cumsum,
)
from tagloom.scaling.scratch import get_shared_dir
from tagloom.scaling.skew import broadcast_or_salted_join, salted_join
from tests.builders import collect_rows
from tests.comparison import assert_same_table, run_sql


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", key_expr, "IF(id % 700 < 90, id, NULL) AS value"
    )


def test_previous_value_and_cumsum_match_window_functions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.select(
        "*",
        F.last("value", True).over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
    )
    ordering = ["key"], F.expr("id DIV 250"), ["id"]
    previous_df = with_previous(skewed, *ordering, {"previous": F.col("value")})
    assert collect_rows(
        with_exclusive_cumsum(previous_df, *ordering, "total", F.col("value"))
    ) == collect_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_joins_match_plain_join(skewed, table, how):
    lookup_df = table(
        "key bigint, name string",
        (0, "hot"),
        (0, "hot again"),
        (None, "null"),
        (4, "cold"),
        (-1, "unused"),
    )
    expected_df = skewed.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert collect_rows(salted_join(skewed, lookup_df, ["key"], how)) == collect_rows(
        expected_df
    )
    for size in (5, MAX_BROADCAST_KEYS + 1):
        assert collect_rows(
            broadcast_or_salted_join(skewed, lookup_df, size, ["key"], how)
        ) == collect_rows(skewed.join(lookup_df, "key", how))


def test_range_buckets_are_balanced_when_all_rows_share_key_and_timestamp(session):
    df = session.range(6000).selectExpr("0 AS key", "0 AS instant", "id AS name")
    assert (
        max(
            collect_rows(
                with_range_buckets(df, ["key"], ["instant", "name"]), RANGE_BUCKET
            ).values()
        )
        < 1000
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (group_edits.group_definition_history, group_edits_sql.GROUP_VERSIONS),
        (
            group_edits.merge_first_changed_column,
            group_edits_sql.FIRST_CHANGE_CATALOGUE,
        ),
    ],
    ids=["history", "first change"],
)
def test_edit_queries_match_sql_when_group_spans_range_buckets(
    session, awkward, query, sql
):
    assert_same_table(query(session, awkward.folder), run_sql(awkward.folder, sql))


def test_salted_join_spreads_hot_key_across_partitions(session):
    facts_df = session.range(0, 9000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(facts_df, facts_df.distinct(), ["key"])
    partition_counts = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert max(count for (key, _), count in partition_counts.items() if key == 0) < 1000


@pytest.mark.parametrize("size", [MAX_BROADCAST_KEYS, MAX_BROADCAST_KEYS + 1])
def test_join_broadcasts_up_to_threshold_and_always_avoids_skew(session, size):
    facts_df = session.range(0, 9000, 1, 16).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    joined_df = broadcast_or_salted_join(facts_df, facts_df.distinct(), size, ["key"])
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == (size == MAX_BROADCAST_KEYS)
    partition_counts = collect_rows(joined_df.select("key", F.spark_partition_id()))
    assert (
        partition_counts.total() == 9000
        and max(count for (key, _), count in partition_counts.items() if key == 0)
        < 1000
    )


@pytest.mark.parametrize("max_local_links", [1000, 3])
def test_connected_components_handles_long_chains(table, max_local_links):
    components = [[f"a{n}" for n in range(40)], ["b2", "b1", "b3"], ["alone"]]
    nodes_df = table(
        "node string", *((node,) for component in components for node in component)
    )
    edges_df = table(
        "a string, b string",
        *(edge for component in components for edge in pairwise(component)),
        ("b1", "b1"),
    )
    labelled_df = connected_components(nodes_df, edges_df, max_local_links)
    actual_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_rows(actual_df, "nodes") == Counter(
        (tuple(sorted(component)),) for component in components
    )


def test_pair_counts_are_correct_when_wide_batch_is_split(monkeypatch):
    monkeypatch.setattr(cooccurrence, "_MAX_CELLS", 10)
    item_lists = [
        ["a", "b", "c", "a"],
        None,
        ["c", "b", None],
        [],
        ["e", "d", "c", "b"],
        ["b", "c"],
    ]
    pair_counts = Counter()
    for batch in cooccurrence._count_item_pairs(pa.scalar("key"), pa.array(item_lists)):
        for _, a, b, count in (row.values() for row in batch.to_pylist()):
            pair_counts[a, b] += count * (a != b)
    assert +pair_counts == Counter(
        pair
        for items in item_lists
        for pair in combinations(sorted(set(items or []) - {None}), 2)
    )


def test_conflicting_rows_match_when_duplicate_ids_exceed_broadcast_limit(awkward):
    feed_df = awkward.feature_feed
    assert collect_rows(
        find_conflicting_rows(feed_df, max_broadcast_ids=0)
    ) == collect_rows(find_conflicting_rows(feed_df))


def test_collect_if_small_respects_row_limit(spark):
    assert len(collect_if_small(spark.range(3), 3)) == 3
    assert collect_if_small(spark.range(10**12), 3) is None


def test_handles_more_than_100k_runs_or_days(spark):
    periods_df = spark.range(100_001).selectExpr(
        "format_string('%012d', id) AS period", "id"
    )
    log_df = periods_df.selectExpr(
        "period AS create_datetime", "'c' AS cust_uuid", "string(id % 2) AS group_uuid"
    )
    assert collect_rows(group_migration(log_df), "from_group", "to_group") == {
        ("0", "1"): 50_000,
        ("1", "0"): 50_000,
    }

    snapshots_df = periods_df.selectExpr("period AS exec_date")
    status_df = periods_df.selectExpr("period AS exec_date", "id != 7 AS status")
    assert filter_completed_snapshots(snapshots_df, status_df).count() == 100_000
    assert (
        filter_by_days(
            snapshots_df, list_completed_days(snapshots_df, status_df)
        ).count()
        == 100_000
    )


def test_shared_dir_requires_configured_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
