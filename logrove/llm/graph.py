"""Connected components of a large graph, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrove.execution import checkpoint_dataframe


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``parent``, point each node at the smallest node in its component.

    Alternates the small-star and large-star steps of Kiveris et al. (SoCC 2014), which converge in few rounds even on
    a long chain. Both sides of every join are materialised, so adaptive execution can split partitions skewed by
    high-degree nodes.
    """
    while True:
        edges = checkpoint_dataframe(edges.distinct())
        children = checkpoint_dataframe(_summarize_parents(edges))
        if not children.filter("NOT is_leaf").count():
            return edges
        min_parents = children.select("node", "least")
        parent_edges = (
            edges.join(min_parents, "node")
            .filter("parent != least")
            .select("parent", "least")
        )
        ancestors = (
            parent_edges.union(min_parents)
            .toDF("node", "parent")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
        )
        edges = ancestors.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _summarize_parents(edges: DataFrame) -> DataFrame:
    """Return each non-root node's smallest parent (``least``) and whether it has one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("parent").alias("least"), (F.count("*") == 1).alias("is_leaf")
    )
    return nodes.filter("least IS NOT NULL")
