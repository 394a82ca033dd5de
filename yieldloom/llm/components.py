"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame

from yieldloom.frames import aggregate
from yieldloom.llm.staging import stage_narrow
from yieldloom.sources.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for every node except each component's smallest.

    ``edge_list`` is a staged table with two id columns. A node's parent is its smallest neighbour
    with a lower id. Each iteration redirects parent edges to the grandparent and all other edges to
    the parents of their endpoints, until convergence. The number of iterations is logarithmic in
    the component size. Iterations never add edges or collect adjacency lists, and each one is
    written to shared storage.
    """
    edges = _orient_edges(edge_list)
    while True:
        parents = stage_narrow(aggregate(edges, ["node"], "min(neighbour) AS parent"))
        updated_edges = stage(
            edges.join(parents, "node")
            .join(parents.toDF("neighbour", "next"), "neighbour", "left")
            .selectExpr(
                "IF(neighbour = parent, node, parent) AS first",
                "coalesce(next, neighbour) AS second",
                "neighbour != parent OR next IS NOT NULL AS changed",
            )
        )
        if updated_edges.filter("changed").isEmpty():
            return parents.toDF("doc_id", "component_id")
        edges = _orient_edges(updated_edges.drop("changed"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    return oriented.filter("node != neighbour")
