"""Exact top-k maximum inner product search by dual-tree traversal of query and data cover trees.

The node pair bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014). Pruning depends on the
intrinsic dimension: most pairs are skipped for clustered vectors, and hardly any for isotropic noise.

Each tree covers one region of the vector space. A query block first searches its most promising shards. The same bound
is then compared with the resulting scores to prune the remaining shards before anything is shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges, iter_runs
from rollbook.llm.regions import partition_by_region
from rollbook.llm.vectors import (
    BLOCK_COMPONENTS,
    ROUNDING_TOLERANCE,
    Arrays,
    TopK,
    SearchMetrics,
    VectorSet,
    finite_vectors,
    l2_norms,
    pack,
    quantize,
    raise_on_overflow,
    to_matrix,
    top_k_per_group,
    visit,
)
from rollbook.session import materialize

# Covering radii shrink by this factor per level. The standard base of 2 gives flat trees in high dimensions.
BASE = 1.3
LEAF_SIZE = 8

# Sibling nodes covering about this many queries are compared with the unpruned data nodes in one matrix operation.
QUERIES_PER_VISIT = 128
NODES_OPENED_PER_STEP = 32


class CoverTree(NamedTuple):
    """An array-backed cover tree.

    Node i covers ``size[i]`` points from ``start[i]``. The first is the centre of both the node and its first child.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order = np.arange(len(ids))
        extents, node_attrs = [(0, len(ids))], []
        while len(node_attrs) < len(extents):
            start, size = extents[len(node_attrs)]
            members = order[start : start + size]
            centred = points[members] - points[members[0]]
            squared_norms = np.einsum("ij,ij->i", centred, centred)
            radius = math.sqrt(squared_norms.max())
            children = (
                _build_ball_cover(centred, squared_norms, radius)
                if size > LEAF_SIZE and 0 < radius < math.inf
                else []
            )
            node_attrs.append((radius, len(extents), len(children)))
            if children:
                members[:] = members[np.concatenate(children)]
                sizes = list(map(len, children))
                extents.extend(zip(start + lengths_to_offsets(sizes), sizes))
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*extents)),
            *map(np.array, zip(*node_attrs)),
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.start[nodes]]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def least(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the minimum of ``values`` over the points in each node."""
        return np.minimum.reduceat(
            values[self.members(nodes)], lengths_to_offsets(self.size[nodes])[:-1]
        )

    def revealed(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points first reached by expanding ``nodes``.

        These are the centres of all but the first child of an internal node, and all but the centre of a leaf.
        """
        internal = nodes[self.n_children[nodes] > 0]
        leaves = nodes[self.n_children[nodes] == 0]
        centres = self.start[
            concat_ranges(self.first_child[internal] + 1, self.n_children[internal] - 1)
        ]
        return np.concatenate(
            [centres, concat_ranges(self.start[leaves] + 1, self.size[leaves] - 1)]
        )


def _build_ball_cover(
    centred: np.ndarray, squared_norms: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Cover the points with balls of the next smaller scale, whose centres are separated by more than that scale."""
    scale = BASE ** (math.ceil(math.log(radius, BASE) - 1e-6) - 1)
    uncovered, balls = np.ones(len(centred), bool), []
    for centre in range(len(centred)):
        if uncovered[centre]:
            in_ball = (
                squared_norms + squared_norms[centre] - 2 * (centred @ centred[centre])
                <= scale * scale
            )
            in_ball[centre] = True
            balls.append(np.flatnonzero(in_ball & uncovered))
            uncovered[balls[-1]] = False
    return balls if len(balls) > 1 else []


def dual_tree_search(queries: CoverTree, data: CoverTree, top_k: TopK) -> None:
    """Update ``top_k``, descending the coarser tree and pruning pairs bounded below a query node's lowest kth score."""
    root = np.zeros(1, np.int64)
    top_k.offer(queries.members(root), data.ids[:1], data.points[:1])

    stack = [(root, root)]
    while stack:
        query_nodes, data_nodes = stack.pop()
        bounds = _upper_bounds(
            queries, query_nodes, data.centres(data_nodes), data.radius[data_nodes]
        )
        unpruned = ~(bounds < queries.least(query_nodes, top_k.kth)[:, None])
        if not unpruned.any():
            continue
        data_nodes = data_nodes[unpruned.any(axis=0)][
            np.argsort(-bounds.max(axis=0)[unpruned.any(axis=0)])
        ]
        query_nodes = query_nodes[unpruned.any(axis=1)]

        is_coarser = (queries.n_children[query_nodes] > 0) & (
            queries.radius[query_nodes] * BASE > data.radius[data_nodes].max()
        )
        if is_coarser.any():
            frontier = np.concatenate(
                [queries.children(query_nodes[is_coarser]), query_nodes[~is_coarser]]
            )
            batch_ids = (
                lengths_to_offsets(queries.size[frontier])[:-1] // QUERIES_PER_VISIT
            )
            stack.extend(
                (frontier[batch_slice], data_nodes)
                for _, batch_slice in iter_runs(batch_ids)
            )
        else:
            expanded = data_nodes[:NODES_OPENED_PER_STEP]
            deferred = data_nodes[NODES_OPENED_PER_STEP:]
            point_indices = data.revealed(expanded)
            children = data.children(expanded)
            top_k.offer(
                queries.members(query_nodes),
                data.ids[point_indices],
                data.points[point_indices],
            )
            stack.append(
                (
                    query_nodes,
                    np.concatenate([children[data.size[children] > 1], deferred]),
                )
            )


def find_candidate_balls(
    queries: CoverTree, lower_bounds: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return the indices of the balls that at least one query leaf cannot prune, given per-query score lower bounds."""
    is_candidate = np.zeros(len(centres), bool)
    stack = [(np.zeros(1, np.int64), np.arange(len(centres)))]
    while stack:
        query_nodes, balls = stack.pop()
        balls = balls[~is_candidate[balls]]
        bounds = _upper_bounds(queries, query_nodes, centres[balls], radii[balls])
        unpruned = ~(bounds < queries.least(query_nodes, lower_bounds)[:, None])
        is_leaf = queries.n_children[query_nodes] == 0
        is_candidate[balls[unpruned[is_leaf].any(axis=0)]] = True
        frontier, remaining_balls = (
            queries.children(query_nodes[unpruned.any(axis=1)]),
            balls[unpruned[~is_leaf].any(axis=0)],
        )
        stack += [
            (frontier[n : n + QUERIES_PER_VISIT], remaining_balls)
            for n in range(0, len(frontier), QUERIES_PER_VISIT)
        ]
    return np.flatnonzero(is_candidate)


def _upper_bounds(
    queries: CoverTree, query_nodes: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return Cauchy-Schwarz upper bounds on the inner products between each query node (row) and ball (column)."""
    query_centres = queries.centres(query_nodes)
    query_norms = l2_norms(query_centres)
    ball_norms = l2_norms(centres)
    max_norm_products = np.outer(
        query_norms + queries.radius[query_nodes], ball_norms + radii
    )
    return (
        query_centres @ centres.T
        + max_norm_products * (1 + ROUNDING_TOLERANCE)
        - np.outer(query_norms, ball_norms)
    )


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    scale: int | None = None,
    *,
    components: int = BLOCK_COMPONENTS,
    effort: SearchMetrics | None = None,
) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    With ``scale``, each component x is quantized to floor(scale * x) and scores are exact integers. Vectors of any
    magnitude are accepted, and an error is raised only if a score in the result overflows a long.

    Ties go to the smaller id, and a query never matches its own id. Rows with a null id, a null vector, or a null or
    non-finite component are dropped. Ids are deduplicated, short vectors are zero-padded and other columns are ignored.
    If either input is empty, no rows are returned. ``components`` is the size of one tree, in vector components.
    """
    is_quantized = scale is not None
    queries, data = (
        VectorSet.of(quantize(vectors, scale) if is_quantized else vectors)
        for vectors in map(finite_vectors, (queries, data))
    )
    n_dims = max(queries.width, data.width)
    schema = f"query_id long, vec_id long, score {'long' if is_quantized else 'double'}"
    query_regions, data_regions = partition_by_region(queries, data, components)
    shards = pack(
        data_regions.rows, lambda rows: CoverTree.build(*to_matrix(rows, n_dims))
    )
    cells = data_regions._replace(rows=None)

    def index_queries(rows: pa.Table) -> Arrays:
        tree = CoverTree.build(*to_matrix(rows, n_dims))
        lower_bounds = rows["floor"].to_numpy()[
            np.searchsorted(rows["vec_id"].to_numpy(), tree.ids)
        ]
        return *tree, lower_bounds, cells.middle_blocks(rows["best_cell"].to_numpy())

    def find_remaining_shards(block: Arrays) -> np.ndarray:
        *tree, lower_bounds, visited = block
        candidate_cells = find_candidate_balls(
            CoverTree(*tree), lower_bounds, cells.centres, cells.radii
        )
        return np.setdiff1d(cells.blocks_of(candidate_cells), visited)

    def search_shard(block: Arrays, shard: Arrays) -> pa.Table:
        *tree, lower_bounds, _ = block
        top_k = TopK(*tree[:2], k, lower_bounds, is_quantized)
        dual_tree_search(CoverTree(*tree), CoverTree(*shard), top_k)
        return top_k.table(effort)

    def search_blocks(blocks: DataFrame) -> DataFrame:
        return visit(
            blocks,
            shards,
            search_shard,
            schema,
            lambda candidates: top_k_per_group(candidates, k),
        )

    first_pass = search_blocks(
        pack(
            query_regions.rows.withColumn("floor", lit(-math.inf)),
            index_queries,
            lambda block: block[-1],
        )
    )
    if data_regions.n_blocks == 1:
        return raise_on_overflow(first_pass)
    first_pass = materialize(first_pass)
    lower_bounds = first_pass.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "double(score) AS floor"
    )
    with_bounds = query_regions.rows.join(
        lower_bounds.hint("merge"), "vec_id", "left"
    ).fillna(-math.inf, "floor")
    return raise_on_overflow(
        top_k_per_group(
            first_pass.union(
                search_blocks(pack(with_bounds, index_queries, find_remaining_shards))
            ),
            k,
        )
    )
