"""Compute the connected components of a document graph entirely in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.scaling.scratch import stored
from tagloom.scaling.skew import salted_join

# Contracting by minimum ID collapses a star graph in one round, but shortens a path by only one edge per round.
# Later rounds use random ranks, which roughly halve any graph.
_ROUNDS_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (columns `a` and `b`) with the smallest ID in its component, as `component_id`.

    Each round merges every node into its lowest-ranked neighbour and drops the resulting self-loops. Salted joins
    handle the skew caused by high-degree nodes and very large components.
    """
    edges = stored(edges.select("a", "b").filter("a != b").distinct())
    rounds = []
    while not edges.isEmpty():
        rank = (
            "other"
            if len(rounds) < _ROUNDS_BY_ID
            else f"xxhash64(other, {len(rounds)})"
        )
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        neighbours = endpoints.selectExpr("node", "explode(array(a, b)) AS other")
        merges = stored(
            neighbours.groupBy("node").agg(
                F.expr(f"min_by(other, {rank}) AS component_id")
            )
        )
        rounds.append(merges)
        contracted = _apply_merges(
            stored(_apply_merges(edges, "a", merges)), "b", merges
        ).filter("a != b")
        edges = stored(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
    if not rounds:
        return edges.toDF("node", "component_id")

    labels = rounds[0]
    for merges in rounds[1:]:
        labels = stored(_apply_merges(labels, "component_id", merges))
    if len(rounds) > _ROUNDS_BY_ID:
        min_ids = (
            labels.groupBy("component_id")
            .agg(F.min("node"))
            .toDF("node", "component_id")
        )
        labels = stored(_apply_merges(labels, "component_id", min_ids))
    return labels


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = salted_join(df, merges.toDF(column, "merged_into"), [column], "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )
