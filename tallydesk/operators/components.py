"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
is logarithmic in component size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame

from tallydesk.functions.expressions import named_columns
from tallydesk.operators.joins import skew_aware_join
from tallydesk.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row of their own.

    ``input_edges`` has two columns, the endpoints of an undirected edge. Neighbours are aggregated
    and joined but never collected into a list, so nodes of any degree are supported.
    """
    endpoints = ", ".join(input_edges.columns)
    directed_edges = input_edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS neighbour"
    )
    edges = materialize(directed_edges.where("node <> neighbour").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        *named_columns(smallest="least(node, min(neighbour))")
    )
    return skew_aware_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "neighbour > node"
    )
    return larger_neighbours.selectExpr("neighbour AS node", "smallest AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_expr = "IF(neighbour = smallest, node, neighbour)"
    return (
        _with_min_neighbour(edges)
        .selectExpr(f"{node_expr} AS node", "smallest AS neighbour")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*named_columns(degree="count(*)", is_leaf="any(neighbour < node)"))
    )
    return nodes.where("is_leaf AND degree > 1").isEmpty()
