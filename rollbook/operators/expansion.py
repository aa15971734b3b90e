"""Flat-map a Python function over rows, for file formats and file systems that Spark does not support natively."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Approximate size limits for an output batch, regardless of how much data one input row expands to.
BATCH_ROWS = 20_000
BATCH_BYTES = 32 * 1024 * 1024


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    result_schema: pa.Schema,
    items_per_row: int = 1,
) -> DataFrame:
    """Call ``func`` on each row's ``input_cols`` and emit one row per returned tuple.

    The ``result_schema`` columns replace ``input_cols``. All other columns are repeated for each tuple and stay in
    Arrow format. If a tuple holds up to ``items_per_row`` records, the batch row limit is divided by that number.
    """
    passthrough_fields = [
        field for field in df.schema.fields if field.name not in input_cols
    ]
    passthrough_cols = [field.name for field in passthrough_fields]

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch.column(name).take(row_indices) for name in passthrough_cols
        ]
        result_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), result_schema)
        ]
        return pa.record_batch(
            [*passthrough_arrays, *result_arrays],
            names=[*passthrough_cols, *result_schema.names],
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_size = [], [], 0
            for row_index, values in enumerate(zip(*map(batch.column, input_cols))):
                for result in func(*(value.as_py() for value in values)):
                    row_indices.append(row_index)
                    results.append(result)
                    buffered_size += sum(
                        len(value)
                        for value in result
                        if isinstance(value, (bytes, list))
                    )
                    if (
                        len(results) * items_per_row >= BATCH_ROWS
                        or buffered_size >= BATCH_BYTES
                    ):
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_size = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(
        process_batches,
        StructType([*passthrough_fields, *from_arrow_schema(result_schema).fields]),
    )
