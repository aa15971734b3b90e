"""Skyline (Pareto front) queries: find the rows that no other row in their group dominates.

Small groups are sorted, so that each row is compared only with the non-dominated rows before it (Chomicki et al.,
"Skyline with Presorting", 2003). Large groups are pruned first.

A grid on the measures' quantiles partitions a large group into cells, and each cell's best row becomes a *pivot*. These
few pivots dominate all rows in lower cells and many others, so pruning takes one pass and no self-join (Mullesgaard et
al., "Efficient Skyline Computation in MapReduce", 2014). Pruning repeats on a finer grid while it remains effective.
Groups that stay large are compared exactly, joining tiles wherever one's upper bound dominates another's lower bound.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.numbers import INFINITY, sum_expressions
from rollbook.functions.text import comma_separated
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.tiles import TILE_ROWS, partition_into_tiles, join_tiles
from rollbook.session import materialize, materialize_to_parquet

GRID_CELLS = 1000


def skyline(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Return the rows for which no other row in the group is at least as large in all ``measures`` and larger in one.

    Rows with equal measures are kept or dropped together. Rows with a null or non-finite measure are excluded. Keys
    must be non-null, and ``rows`` is read twice.
    """
    size = len(measures)
    with_points = project(
        rows,
        "*",
        _point=f"array({comma_separated(f'double({name})' for name in measures)})",
    )
    with_points = with_points.filter(f"forall(_point, x -> abs(x) < {INFINITY})")
    points = materialize(with_points.select(*keys, "_point").distinct())
    non_dominated = reduce(
        DataFrame.unionByName, _non_dominated_points(points, keys, size)
    )
    return lookup_join(
        with_points, non_dominated, [*keys, "_point"], "left_semi"
    ).select(rows.columns)


def _non_dominated_points(
    points: DataFrame, keys: Sequence[str], size: int
) -> Iterator[DataFrame]:
    """Yield the non-dominated points in passes. Each pass solves the groups that are small and prunes the rest."""
    n_previous = math.inf
    while True:
        large_groups = materialize(
            aggregate(points.groupBy(*keys), _n="count(*)").filter(f"_n > {TILE_ROWS}")
        )
        fronts = _pareto_fronts(
            lookup_join(points, large_groups, keys, "left_anti"), keys, size
        )
        yield project(fronts, *keys, _point="explode(front)")
        if not (n_remaining := aggregate(large_groups, n="sum(_n)").first().n):
            return
        remaining = lookup_join(points, large_groups, keys, "left_semi")
        if 2 * n_remaining > n_previous:
            yield _drop_dominated(remaining, keys, size)
            return
        points = materialize_to_parquet(_prune_by_pivots(remaining, keys, size))
        n_previous = n_remaining


def _dominates(winner: str, other: str, size: int) -> str:
    return f"({' AND '.join(f'{winner}[{j}] >= {other}[{j}]' for j in range(size))} AND {winner} != {other})"


def _pareto_fronts(points: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Collect each group's non-dominated points into the array ``front``. The caller must bound the group size."""
    collected = aggregate(
        points.groupBy(*keys), falling="sort_array(collect_list(_point), false)"
    )
    merge_expr = f"IF(exists(kept, b -> {_dominates('b', 'a', size)}), kept, array_append(kept, a))"
    front = f"aggregate(falling, CAST(array() AS array<array<double>>), (kept, a) -> {merge_expr})"
    return compute_once(collected, front=front).drop("falling")


def _prune_by_pivots(points: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    n_bins = max(int(GRID_CELLS ** (1 / size) + 1e-9), 1)
    probabilities = (
        f"array({comma_separated(f'{(i + 1) / n_bins}D' for i in range(n_bins))})"
    )
    quantiles = comma_separated(
        f"percentile_approx(_point[{j}], {probabilities}, 1000)" for j in range(size)
    )
    with_grid = lookup_join(
        points, aggregate(points.groupBy(*keys), cuts=f"array({quantiles})"), keys
    )
    scaled = (
        f"coalesce(try_divide(_point[{j}], cuts[{j}][{n_bins - 1}] - cuts[{j}][0]), 0)"
        for j in range(size)
    )
    binned = project(
        with_grid,
        *keys,
        "_point",
        cell="zip_with(_point, cuts, (x, edges) -> size(filter(edges, edge -> edge < x)))",
        merit=sum_expressions(scaled),
    )
    pivots = aggregate(
        binned.groupBy(*keys, "cell"), _point="max(struct(merit, _point))._point"
    )
    with_pivots = lookup_join(points, _pareto_fronts(pivots, keys, size), keys)
    # Keep the lambda out of the join condition, where Spark can mistake it for a filter on one side only.
    flagged = compute_once(
        with_pivots, beaten=f"exists(front, b -> {_dominates('b', '_point', size)})"
    )
    return flagged.filter("NOT beaten").drop("front", "beaten")


def _drop_dominated(points: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    def build_bound(agg_func: str, point_col: str) -> str:
        return f"array({comma_separated(f'{agg_func}({point_col}[{j}])' for j in range(size))})"

    left = partition_into_tiles(
        "tile", points, keys, ["_point"], worst=build_bound("min", "_point")
    )
    other_points = project(points, *keys, rival="_point")
    right = partition_into_tiles(
        "rival_tile", other_points, keys, ["rival"], best=build_bound("max", "rival")
    )
    dominated = join_tiles(
        left,
        right,
        keys,
        _dominates("best", "worst", size),
        _dominates("rival", "_point", size),
    )
    return points.join(
        dominated.select(*keys, "_point").distinct(), [*keys, "_point"], "left_anti"
    )
