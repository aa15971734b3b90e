"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths shrink
geometrically with each iteration, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize


def connected_components(input_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes are omitted.

    Each row of ``input_edges`` connects a ``node`` to a ``neighbour``. The ``scope`` columns identify separate graphs.
    """
    oriented_edges = project(
        input_edges,
        *scope,
        high="greatest(node, neighbour)",
        low="least(node, neighbour)",
    )
    edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _has_converged(edges, scope):
        edges = materialize(_small_star(materialize(_large_star(edges, scope)), scope))
    return project(edges, *scope, node="high", root="low")


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate(
        edges.groupBy(*scope, "high"), smallest="min(low)"
    ).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges, min_neighbours, [*scope, "low"], "left")
    return project(joined_df, *scope, "high", low="coalesce(smallest, low)")


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate(edges.groupBy(*scope, "high"), smallest="min(low)")
    joined_df = lookup_join(edges, min_neighbours, [*scope, "high"])
    return project(
        joined_df, *scope, high="IF(low = smallest, high, low)", low="smallest"
    ).distinct()


def _has_converged(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees = aggregate(
        endpoints.groupBy(*scope, "node"),
        degree="count(*)",
        has_smaller="bool_or(is_high)",
    )
    return degrees.filter("has_smaller AND degree > 1").isEmpty()
