"""Small NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield (value, slice) for each run of equal integers."""
    offsets = run_offsets(values).tolist()
    for start, end in zip(offsets, offsets[1:]):
        yield int(values[start]), slice(start, end)


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as integer codes starting at 0, in order of first appearance."""
    return pd.factorize(values)[0]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at ``offsets`` into binary values, which Spark shuffles as opaque bytes."""
    values = np.ascontiguousarray(values)
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets) * row_bytes, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())],
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column as one flat array and its row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def as_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a binary column to an array of ``bytes`` objects."""
    return column.to_numpy(zero_copy_only=False)


def text_codec() -> pa.Codec:
    """Return the Zstandard codec for text. On prose, this level saves a sixth over the fastest; higher ones add little."""
    return pa.Codec("zstd", compression_level=5)


def compress(batch: pa.RecordBatch) -> bytes:
    """Serialize and compress a record batch. The schema is omitted, since both writer and reader know it."""
    message = batch.serialize()
    return message.size.to_bytes(8, "little") + text_codec().compress(
        message, asbytes=True
    )


def decompress(payload: bytes, schema: pa.Schema) -> pa.RecordBatch:
    message = pa.decompress(
        memoryview(payload)[8:], int.from_bytes(payload[:8], "little"), "zstd"
    )
    return pa.ipc.read_record_batch(message, schema)
