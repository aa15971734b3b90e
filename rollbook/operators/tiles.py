"""Theta joins (non-equi joins) within groups of any size.

Each side is sorted and partitioned into *tiles*, which are summarised by bounds on their values. Only tile pairs whose
bounds allow a match are joined, each as a small independent unit of work (Okcan and Riedewald, "Processing
Theta-Joins using MapReduce", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_position
from rollbook.session import materialize

TILE_ROWS = 1000

# A tile pair is only a few kilobytes but needs a million comparisons, so tasks are sized by comparison count.
COMPARISONS_PER_TASK = 20_000_000
MAX_TASKS = 100_000


class Tiles(NamedTuple):
    """A tiled DataFrame: ``rows`` has the tile ID in column ``name``; ``bounds`` has each tile's size and bounds."""

    name: str
    rows: DataFrame
    bounds: DataFrame


def partition_into_tiles(
    name: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str], **bounds: str
) -> Tiles:
    """Split each group into tiles by the unique sort key ``order``, and compute the ``bounds`` aggregates per tile."""
    numbered = project(
        with_position(rows, order, keys),
        *rows.columns,
        **{name: f"(position - 1) div {TILE_ROWS}"},
    )
    tiled = materialize(numbered)
    return Tiles(
        name,
        tiled,
        aggregate(tiled.groupBy(*keys, name), **{f"{name}_size": "count(*)"}, **bounds),
    )


def join_tiles(
    left: Tiles, right: Tiles, keys: Sequence[str], tile_condition: str, condition: str
) -> DataFrame:
    """Join rows within each group on ``condition``, which must imply that their tiles satisfy ``tile_condition``."""
    join_keys = [*keys, left.name, right.name]
    candidates = lookup_join(left.bounds, right.bounds, keys).filter(tile_condition)
    pairs = materialize(
        project(candidates, *join_keys, work=f"{left.name}_size * {right.name}_size")
    )
    cost = aggregate(pairs, work="coalesce(sum(double(work)), 0)").first().work
    n_tasks = min(
        int(cost // COMPARISONS_PER_TASK)
        + pairs.sparkSession.sparkContext.defaultParallelism,
        MAX_TASKS,
    )

    def replicate(side: Tiles) -> DataFrame:
        return lookup_join(
            side.rows, pairs.drop("work"), [*keys, side.name]
        ).repartition(n_tasks, *join_keys)

    return (
        replicate(left)
        .join(replicate(right).hint("merge"), join_keys)
        .filter(condition)
        .drop(left.name, right.name)
    )
