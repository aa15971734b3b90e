"""Serialize the suffixes that one block sends to one task as a shuffle payload with minimal fixed overhead.

The number of tasks grows with the corpus while the block size is fixed, so payloads shrink to a few suffixes. They
therefore use a minimal header, and their text is compressed with a dictionary shared by all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from rollbook.llm.arrays import (
    as_bytes,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
)

DICTIONARY_BYTES = 2**16
COMPRESSION_LEVEL = 5

# Below this sample size, the corpus is too small to benefit from a compression dictionary.
MIN_SAMPLE_BYTES = 2**13


@dataclass(frozen=True)
class PayloadCodec:
    """Binary codec for rows of non-null integers and byte strings.

    A payload's ``numbers`` starts with each column's byte width, computed per block. Zigzag-encoded rows follow, with
    each string replaced by its length. ``text`` holds the compressed strings in column-major order.
    """

    COLUMNS = "part int, block long, numbers binary, text binary"

    schema: pa.Schema
    dictionary: bytes

    @classmethod
    def for_text(cls, schema: pa.Schema, sample: Sequence[bytes]) -> PayloadCodec:
        if sum(map(len, sample)) < MIN_SAMPLE_BYTES:
            return cls(schema, b"")
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(sample), k=64, d=6, level=COMPRESSION_LEVEL
        )
        return cls(schema, dictionary.as_bytes())

    def pack(
        self, batch: pa.RecordBatch, partition_ids: np.ndarray, block: int
    ) -> pa.RecordBatch:
        """Encode one payload for each run of consecutive rows with the same partition id."""
        strings = {
            field.name: from_binary(batch[field.name])
            for field in self.schema
            if field.type == pa.binary()
        }
        values = [
            np.diff(strings[name][1]) if name in strings else np.int64(batch[name])
            for name in self.schema.names
        ]
        zigzag = [((column << 1) ^ (column >> 63)).view("<u8") for column in values]
        widths = bytes(
            max((int(column.max()).bit_length() + 7) // 8, 1) for column in zigzag
        )
        records = np.hstack(
            [
                column[:, None].view(np.uint8)[:, :width]
                for column, width in zip(zigzag, widths)
            ]
        )

        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, self._shared(), write_dict_id=False
        )
        boundaries = run_offsets(partition_ids)
        numbers = []
        texts = []
        for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist()):
            numbers.append(widths + records[start:end].tobytes())
            texts.append(
                compressor.compress(
                    b"".join(
                        data[offsets[start] : offsets[end]]
                        for data, offsets in strings.values()
                    )
                )
            )
        routing_columns = {
            "part": np.int32(partition_ids[boundaries[:-1]]),
            "block": np.full(len(texts), block),
        }
        return pa.record_batch({**routing_columns, "numbers": numbers, "text": texts})

    def unpack(self, payloads: pa.Table) -> tuple[pa.RecordBatch, np.ndarray]:
        """Decode ``payloads`` into a single batch and return it with the row offset of each payload."""
        n_columns = len(self.schema)
        decompressor = zstandard.ZstdDecompressor(self._shared())
        strings = {
            i: [] for i, field in enumerate(self.schema) if field.type == pa.binary()
        }
        matrices = []
        for numbers, text in zip(
            as_bytes(payloads["numbers"]), as_bytes(payloads["text"])
        ):
            widths, records = np.split(np.frombuffer(numbers, np.uint8), [n_columns])
            is_stored = (np.arange(8) < widths[:, None]).ravel()
            padded = np.zeros(
                (len(records) // is_stored.sum(), len(is_stored)), np.uint8
            )
            padded[:, is_stored] = records.reshape(len(padded), -1)
            zigzag = padded.view("<u8")
            matrices.append(((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64))
            text = decompressor.decompress(text)
            for i, chunks in strings.items():
                size = matrices[-1][:, i].sum()
                chunks.append(text[:size])
                text = text[size:]

        columns = list(np.concatenate(matrices).T)
        for i, chunks in strings.items():
            columns[i] = to_binary(
                np.frombuffer(b"".join(chunks), np.uint8),
                lengths_to_offsets(columns[i]),
            )
        return pa.record_batch(columns, schema=self.schema), lengths_to_offsets(
            list(map(len, matrices))
        )

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )
