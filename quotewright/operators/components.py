"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and even a long chain converges in a roughly logarithmic number of iterations.
"""

from pyspark.sql import DataFrame

from quotewright.functions.columns import aggregate, project
from quotewright.operators.joins import LookupTable
from quotewright.sources.scratch import materialise


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`high`, `low`), with low < high, until each node points to its component's minimum node."""
    edges = materialise(edges.select("high", "low").distinct())
    while _has_non_star_components(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _has_non_star_components(edges: DataFrame) -> bool:
    """Check whether any node has both a smaller neighbour and degree > 1, which cannot occur after convergence."""
    nodes = aggregate(
        _symmetrize_edges(edges), ["node"], tangled="min(other) < node AND count(*) > 1"
    )
    return nodes.filter("tangled").count() > 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = LookupTable(
        aggregate(symmetric_edges, ["node"], low="least(node, min(other))"), ["node"]
    )
    return project(
        min_nodes.join(symmetric_edges.filter("other > node")), "other AS high", "low"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = LookupTable(aggregate(edges, ["high"], hub="min(low)"), ["high"])
    return project(
        min_nodes.join(edges), high="IF(low = hub, high, low)", low="hub"
    ).distinct()
