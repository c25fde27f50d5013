"""Connected components by hooking and pointer jumping (Liu and Tarjan, 2019).

Edges point from a child to a parent with a smaller id. In each iteration a node keeps only its
minimum parent and links its other parents to that one, and every edge is shortcut to its parent's
minimum parent. An iteration is one aggregation and two salted joins, so no node's neighbours are
collected in a single task, and path lengths are halved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import LookupTable, lookup_all
from halfstar.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a table of id pairs to ``component_id``, its smallest reachable id.

    The result has no row for the smallest id of each component.
    """
    edges_df = _materialize_edges(pairs_df)
    while not (
        unconverged_df := materialize(_find_unconverged_nodes(edges_df))
    ).isEmpty():
        lookups = [
            LookupTable(unconverged_df.toDF(endpoint, f"above_{endpoint}"), endpoint)
            for endpoint in edges_df.columns
        ]
        relinked_df = lookup_all(edges_df, lookups).selectExpr(
            "IF(parent != above_child, above_child, child)",
            "coalesce(above_parent, parent)",
        )
        edges_df = _materialize_edges(relinked_df)
    return edges_df.toDF("doc_id", "component_id")


def _materialize_edges(pairs_df: DataFrame) -> DataFrame:
    edges_df = pairs_df.toDF("one", "other").where("one != other")
    directed_df = edges_df.selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    return materialize(directed_df.distinct())


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and children."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (node, above)"
    )
    n_roles = F.count("above") + F.bool_or(F.isnull("above")).cast("int")
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("above").alias("lowest"), n_roles.alias("n_roles")
    )
    return nodes_df.where("n_roles > 1").drop("n_roles")
