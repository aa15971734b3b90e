"""Run streaming queries over all available input, storing checkpoints alongside the output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.sources.tables import OutputTables


def process_available_batches(
    stream: DataFrame,
    outputs: OutputTables,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
) -> None:
    """Call ``process_batch`` with each micro-batch and its label until all available input is processed.

    After a restart, Spark replays the incomplete batch with the same label. ``process_batch`` must either
    be idempotent, or commit the label with its write and skip any table that already has that label.
    """
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: process_batch(batch, f"{name} batch {batch_id}")
        )
        .option("checkpointLocation", outputs.path(f"checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
