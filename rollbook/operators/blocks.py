"""Apply vectorised NumPy kernels to batches of size-bounded row blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

# Maximum rows per block. Callers must split larger groups or use a distributed algorithm for them.
BLOCK_ROWS = 20_000

# Maximum rows per kernel call, unless a single block is larger.
STACK_ROWS = 4_000


def map_blocks(
    blocks: DataFrame, kernel: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply ``kernel`` to the ``block`` column, a matrix of doubles, and replace it with the array column ``result``.

    Blocks with the same row count are stacked, so Python overhead is incurred per block size rather than
    per block. ``kernel`` maps an array of shape (blocks, rows, columns) to one of shape (blocks, results).
    """
    passthrough_fields = [
        field for field in blocks.schema.fields if field.name != "block"
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                results = _apply_kernel(kernel, batch.column("block"))
                offsets = np.arange(
                    0, results.size + 1, results.shape[1], dtype=np.int32
                )
                yield batch.drop_columns("block").append_column(
                    "result", pa.ListArray.from_arrays(offsets, results.ravel())
                )

    return blocks.mapInArrow(
        process_batches,
        StructType(
            [*passthrough_fields, StructField("result", ArrayType(DoubleType()))]
        ),
    )


def _apply_kernel(
    kernel: Callable[[np.ndarray], np.ndarray], blocks: pa.ListArray
) -> np.ndarray:
    sizes = blocks.value_lengths().to_numpy()
    rows = blocks.flatten().flatten().to_numpy().reshape(sizes.sum(), -1)
    offsets = np.cumsum(sizes) - sizes
    batch_indices, results = [], []
    for size in np.unique(sizes):
        block_indices = np.flatnonzero(sizes == size)
        batch_size = max(STACK_ROWS // size, 1)
        for start in range(0, len(block_indices), batch_size):
            batch_indices.append(block_indices[start : start + batch_size])
            results.append(
                kernel(rows[offsets[batch_indices[-1], None] + np.arange(size)])
            )
    return np.concatenate(results)[np.argsort(np.concatenate(batch_indices))]
