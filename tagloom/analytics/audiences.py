"""Audience analytics. A group's audience is every customer with at least half of its tags, regardless of assignment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.quoting import sql_texts
from tagloom.operators.matching import MatchCriteria, GroupMatcher
from tagloom.scaling.bounded import create_local_df
from tagloom.scaling.components import connected_components
from tagloom.scaling.cooccurrence import count_cooccurrences
from tagloom.scaling.scratch import checkpoint_df

AUDIENCE_CRITERIA = MatchCriteria(min_share=0.5)


def _memberships(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the `audiences` array of each customer who belongs to at least one audience."""
    matched = GroupMatcher(groups).with_matches(customers, AUDIENCE_CRITERIA)
    return matched.selectExpr("matches.group_uuid AS audiences").filter(
        "size(audiences) > 0"
    )


def audience_overlap(customers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the audience sizes, `shared` customer count and Jaccard `similarity` of each overlapping group pair."""
    return count_cooccurrences(_memberships(customers, groups), "audiences").selectExpr(
        "item_a AS group_a",
        "item_b AS group_b",
        "count_a AS audience_a",
        "count_b AS audience_b",
        "both AS shared",
        "both / (count_a + count_b - both) AS similarity",
    )


def cluster_groups(
    customers: DataFrame, groups: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Cluster groups into connected components by audience similarity; the lowest `group_uuid` is the `family_id`."""
    similar_pairs = audience_overlap(customers, groups).filter(
        F.col("similarity") >= min_similarity
    )
    members = connected_components(
        groups.selectExpr("group_uuid AS node"),
        similar_pairs.selectExpr("group_a AS a", "group_b AS b"),
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return members.join(clusters, "component").selectExpr(
        "node AS group_uuid", "family_id", "family_size"
    )


def greedy_max_coverage(
    customers: DataFrame, groups: DataFrame, max_picks: int = 20
) -> DataFrame:
    """Iteratively select the group that covers the most uncovered customers, breaking ties by lowest id.

    Each iteration runs one aggregation over the uncovered customers. That set is checkpointed each time it shrinks by
    75%, so the total cost is only a few full scans.
    """
    uncovered = checkpoint_df(_memberships(customers, groups))
    num_reachable = num_checkpointed = uncovered.count()
    picks, num_covered = [], 0
    while len(picks) < max_picks and num_covered < num_reachable:
        remaining = uncovered.filter(
            f"NOT arrays_overlap(audiences, {sql_texts(pick[1] for pick in picks)})"
        )
        if 4 * (num_reachable - num_covered) <= num_checkpointed:
            uncovered = remaining = checkpoint_df(remaining)
            num_checkpointed = num_reachable - num_covered
        gains = (
            remaining.selectExpr("explode(audiences) AS group_uuid")
            .groupBy("group_uuid")
            .count()
        )
        group_uuid, gain = gains.orderBy(F.desc("count"), "group_uuid").first()
        num_covered += gain
        picks.append((len(picks) + 1, group_uuid, gain, num_covered))
    return create_local_df(
        customers.sparkSession,
        picks,
        "pick_no bigint, group_uuid string, added bigint, covered bigint",
    )
