"""Partition vectors into equal-sized, spatially local blocks so that a search can prune most of them.

Cell centres form an epsilon-net over a sample of the data, like one level of a cover tree: no two centres are
closer than any sampled point is to its nearest centre. Cells are ordered so that neighbours are adjacent, and that
ordering is split into fixed-size blocks. A skewed cell, such as one with many duplicates, spans several blocks.
The sample only affects partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, pmod, xxhash64

from rollbook.llm.arrays import lengths_to_offsets, concat_ranges
from rollbook.llm.tasks import count_partitions, with_computed_columns
from rollbook.llm.vectors import (
    SCORES_PER_STEP,
    VectorSet,
    l2_norms,
    to_padded_matrix,
    to_matrix,
)
from rollbook.session import materialize

CELLS_PER_SHARD = 32
MAX_CELLS = 2048

# Rows sampled per cell, and a cap on the total number of vector components in the sample.
SAMPLES_PER_CELL = 8
MAX_SAMPLED_COMPONENTS = 2**22

# A query block covers about as much of the vector space as a data shard, subject to this minimum row count.
MIN_BLOCK_QUERIES = 128

CELL_ASSIGNMENT_SCHEMA = pa.schema(
    {"cell": pa.int32(), "distance": pa.float64(), "best_cell": pa.int32()}
)


class Regions(NamedTuple):
    """Vectors with their assigned ``block`` and ``best_cell``, the cell whose centre maximizes the inner product.

    The vectors of cell i lie within ``radii[i]`` of its centre and start at ``offsets[i]`` in the global ordering.
    """

    rows: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    offsets: np.ndarray
    block_rows: int

    @classmethod
    def of(cls, vectors: VectorSet, centres: np.ndarray, block_rows: int) -> Regions:
        if len(centres) == 1:
            blocked_df = vectors.dealt(block_rows).withColumn("best_cell", lit(0))
            return cls(
                blocked_df,
                centres,
                np.array([np.inf]),
                lengths_to_offsets([vectors.size]),
                block_rows,
            )

        assigned_df = with_computed_columns(
            vectors.rows,
            col("embedding"),
            lambda batches: _assign_cells(batches, centres),
            CELL_ASSIGNMENT_SCHEMA,
        )
        assigned_df = materialize(assigned_df)
        sizes = np.zeros(len(centres), np.int64)
        radii = np.zeros(len(centres))
        for cell, size, radius in (
            assigned_df.groupBy("cell").agg(count("*"), F.max("distance")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        position = _lookup_by_cell(lengths_to_offsets(sizes)) + pmod(
            xxhash64("vec_id"), _lookup_by_cell(sizes)
        )
        blocked_df = assigned_df.withColumn("block", floor(position / block_rows)).drop(
            "cell", "distance"
        )
        return cls(blocked_df, centres, radii, lengths_to_offsets(sizes), block_rows)

    @property
    def n_blocks(self) -> int:
        return count_partitions(self.offsets[-1], self.block_rows)

    def blocks_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the blocks that contain vectors from any of the given cells."""
        cells = cells[self.offsets[cells + 1] > self.offsets[cells]]
        first = self.offsets[cells] // self.block_rows
        last = (self.offsets[cells + 1] - 1) // self.block_rows
        return np.unique(concat_ranges(first, last - first + 1))

    def middle_blocks(self, cells: np.ndarray) -> np.ndarray:
        """Return the distinct blocks at the midpoints of the given cells."""
        return np.unique(
            (self.offsets[cells] + self.offsets[cells + 1]) // 2 // self.block_rows
        )


def partition_by_region(
    queries: VectorSet, data: VectorSet, max_components: int
) -> tuple[Regions, Regions]:
    """Partition queries into blocks and data into shards of up to about ``max_components``, using the same cells."""
    width = max(queries.width, data.width)
    shard_rows = count_partitions(max_components, width)
    n_shards = count_partitions(data.size, shard_rows)
    centres = np.zeros((1, width))
    if n_shards > 1:
        n_cells = min(
            CELLS_PER_SHARD * n_shards,
            MAX_CELLS,
            count_partitions(MAX_SAMPLED_COMPONENTS, SAMPLES_PER_CELL * width),
        )
        sample_df = data.rows.orderBy(xxhash64("vec_id", lit("cell"))).limit(
            SAMPLES_PER_CELL * n_cells
        )
        centres = _order_by_nearest_neighbour(
            _sample_farthest_points(to_matrix(sample_df.toArrow(), width)[1], n_cells)
        )
    query_rows = min(
        shard_rows, max(MIN_BLOCK_QUERIES, count_partitions(queries.size, n_shards))
    )
    return Regions.of(queries, centres, query_rows), Regions.of(
        data, centres, shard_rows
    )


def _sample_farthest_points(points: np.ndarray, max_points: int) -> np.ndarray:
    """Select up to ``max_points`` points by farthest-point sampling (Gonzalez, 1985)."""
    sq_norms = l2_norms(points) ** 2
    selected = []
    sq_distances = np.full(len(points), np.inf)
    while len(selected) < max_points and sq_distances.max() > 0:
        selected.append(sq_distances.argmax())
        sq_distances = np.fmin(
            sq_distances,
            sq_norms + sq_norms[selected[-1]] - 2 * (points @ points[selected[-1]]),
        )
        sq_distances[selected[-1]] = 0
    return np.unique(points[selected], axis=0)


def _order_by_nearest_neighbour(centres: np.ndarray) -> np.ndarray:
    """Reorder the centres in place along a greedy nearest-neighbour path and return them."""
    for i in range(1, len(centres)):
        nearest = i + l2_norms(centres[i:] - centres[i - 1]).argmin()
        centres[[i, nearest]] = centres[[nearest, i]]
    return centres


def _assign_cells(
    batches: Iterator[pa.ListArray], centres: np.ndarray
) -> Iterator[list]:
    half_sq_norms = l2_norms(centres) ** 2 / 2
    chunk_size = count_partitions(SCORES_PER_STEP, len(centres))
    for batch in batches:
        vectors = to_padded_matrix(batch, centres.shape[1])
        cells, best_cells = np.zeros((2, len(vectors)), np.int32)
        for start in range(0, len(vectors), chunk_size):
            inner_products = vectors[start : start + chunk_size] @ centres.T
            cells[start : start + chunk_size] = (inner_products - half_sq_norms).argmax(
                axis=1
            )
            best_cells[start : start + chunk_size] = inner_products.argmax(axis=1)
        yield [cells, l2_norms(vectors - centres[cells]), best_cells]


def _lookup_by_cell(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")[col("cell")]
