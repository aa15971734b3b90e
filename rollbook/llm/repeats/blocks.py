"""Pack documents into compressed blocks so that results map back to their texts without a join on ``doc_id``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.llm.arrays import as_bytes, lengths_to_offsets, iter_runs, text_codec
from rollbook.llm.corpus import text_or_empty
from rollbook.session import materialize

BLOCK_BYTES = 4 * 2**20

# Sentinel that makes rows with a null doc_id sort last.
MAX_DOC_ID = 2**63 - 1


def unpack(
    content: pa.BinaryScalar,
) -> tuple[np.ndarray, np.ndarray, list[pa.ChunkedArray]]:
    """Deserialize a block into its document ids, texts and passthrough columns."""
    ids, texts, *passthrough_columns = (
        pa.ipc.open_stream(content.as_buffer()).read_all().columns
    )
    return ids.to_numpy(), as_bytes(texts), passthrough_columns


class DocumentBlocks:
    """Whole documents materialized as ``rows`` (block, n_bytes, content). ``results`` replaces the text on output."""

    def __init__(
        self, docs: DataFrame, result_schema: pa.Schema, block_bytes: int = BLOCK_BYTES
    ):
        self.results = result_schema
        passthrough_indices = [
            i
            for i, name in enumerate(docs.columns)
            if name.lower() not in ("text", *result_schema.names)
        ]
        self.carried = [docs.schema[i] for i in passthrough_indices]

        doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
        renamed_df = docs.select(doc_id, text_or_empty().cast("binary"), "*").toDF(
            "doc_id", "text", *(f"column_{i}" for i in range(len(docs.columns)))
        )
        packed_df = renamed_df.select(
            "doc_id", "text", *(f"column_{i}" for i in passthrough_indices)
        ).mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes),
            "n_bytes long, content binary",
        )
        self.rows = materialize(
            packed_df.withColumn("block", monotonically_increasing_id())
        )
        self.n_blocks, self.n_bytes = (
            total or 0 for total in self.rows.agg(count("*"), F.sum("n_bytes")).first()
        )

    def with_replies(
        self,
        replies: DataFrame,
        combine: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup the blocks with ``replies`` by block id and apply ``combine`` to each group."""
        blocks_df = self.rows.select(col("block").alias("block"), "content")
        return (
            blocks_df.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(combine, schema)
        )

    def documents(
        self, replies: DataFrame, build_results: Callable[[np.ndarray, pa.Table], list]
    ) -> DataFrame:
        """Unpack the documents, adding the columns ``build_results`` computes from each block's texts and replies."""
        fields = [*self.carried, *from_arrow_schema(self.results)]
        schema = StructType(
            [
                StructField(f"column_{i}", field.dataType)
                for i, field in enumerate(fields)
            ]
        )
        result_schema = self.results

        def combine(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            _, texts, passthrough_columns = unpack(block["content"][0])
            results = pa.table(
                build_results(texts, block_replies), schema=result_schema
            )
            return pa.table(
                [*passthrough_columns, *results.columns], names=schema.names
            )

        return self.with_replies(replies, combine, schema).toDF(
            *(field.name for field in fields)
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=text_codec(), use_threads=False)
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for _, row_slice in iter_runs(offsets[:-1] // block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            n_bytes = offsets[row_slice.stop] - offsets[row_slice.start]
            yield pa.record_batch(
                {"n_bytes": [n_bytes], "content": [sink.getvalue().to_pybytes()]}
            )
