"""Connected components of many independent graphs, one per value of a grouping column."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe

MAX_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, group_col: str, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` has the columns ``group_col``, ``a`` and ``b``. A graph is solved in a single task only once it
    is known to have at most ``max_task_edges`` edges. Until then the graphs are reduced by
    randomised contraction (Bögeholz, Brand and Todor, ICDE 2020), which needs
    only joins and takes a logarithmic number of iterations even on a long chain.
    """
    edges = checkpoint_dataframe(_normalize_edges(edges, group_col))
    leader_mappings = []
    while (
        not edges.groupBy(group_col)
        .count()
        .filter(F.col("count") > max_task_edges)
        .isEmpty()
    ):
        leader_mappings.append(
            checkpoint_dataframe(_elect_leaders(edges, group_col, len(leader_mappings)))
        )
        for endpoint in ("a", "b"):
            leaders = leader_mappings[-1].withColumnRenamed("node", endpoint)
            edges = (
                edges.join(leaders, [group_col, endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = checkpoint_dataframe(_normalize_edges(edges, group_col))

    schema = edges.toDF(group_col, "node", "component").schema
    labels = edges.groupBy(group_col).applyInArrow(_label_graph, schema)
    for mapping in reversed(leader_mappings):
        propagated_labels = mapping.join(
            labels.withColumnRenamed("node", "leader"), [group_col, "leader"], "left"
        )
        labels = propagated_labels.select(
            group_col, "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame, group_col: str) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr(group_col, "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, group_col: str, iteration: int) -> DataFrame:
    """Map each node to its leader: whichever of itself and its neighbours has the lowest hash in this iteration."""
    candidates = edges.selectExpr(
        group_col, "stack(4, a, a, a, b, b, a, b, b) AS (node, leader)"
    )
    min_by_hash = F.min(F.struct(F.xxhash64(F.lit(iteration), "leader"), "leader"))
    return candidates.groupBy(group_col, "node").agg(
        min_by_hash["leader"].alias("leader")
    )


def _label_graph(edges: pa.Table) -> pa.Table:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parent[find_root(b)] = find_root(a)
    nodes, node_type = list(parent), edges["a"].type
    return pa.table(
        {
            edges.column_names[0]: pa.repeat(edges[0][0], len(nodes)),
            "node": pa.array(nodes, node_type),
            "component": pa.array([find_root(node) for node in nodes], node_type),
        }
    )
