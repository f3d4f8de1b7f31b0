"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagloom.scaling.bounded import collect_if_small, create_local_df
from tagloom.scaling.scratch import checkpoint_df

MAX_LOCAL_EDGES = 100_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each string `node` with its connected `component`, given `edges` with endpoints `a` and `b`.

    Each iteration contracts the graph by merging every node into its lowest-hash neighbour, until few enough edges
    remain to run union-find on the driver. The iteration count is logarithmic in the nodes, regardless of path length.
    """
    labels = nodes.selectExpr("node", "node AS component")
    edges = checkpoint_df(edges.select("a", "b").filter("a != b"))
    seed = 0
    while (local_edges := collect_if_small(edges, max_local_edges)) is None:
        seed += 1
        endpoints = edges.selectExpr("explode(array(a, b)) AS component", "a", "b")
        candidates = endpoints.selectExpr("component", "explode(array(a, b)) AS other")
        min_hash_node = F.expr(f"min_by(other, xxhash64(other, {seed})) AS merged")
        label_map = checkpoint_df(candidates.groupBy("component").agg(min_hash_node))
        labels = checkpoint_df(_relabel(labels, "component", label_map))
        edges = checkpoint_df(
            _relabel(_relabel(edges, "a", label_map), "b", label_map)
            .filter("a != b")
            .distinct()
        )
    label_map = create_local_df(
        nodes.sparkSession,
        _roots(local_edges).items(),
        "component string, merged string",
    )
    return _relabel(labels, "component", label_map)


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = df.join(label_map.withColumnRenamed("component", column), column, "left")
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)


def _roots(edges: list[Row]) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    return {node: find_root(node) for node in parent}
