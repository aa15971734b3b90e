"""Batched broadcast joins of any number of narrow rows to a table of wide rows that must never be shuffled."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_position
from rollbook.session import run_in_parallel, materialize

# Maximum number of batches that run at once, each with its own broadcast.
MAX_CONCURRENT_BATCHES = 4


def process_in_batches(
    wide_df: DataFrame,
    keys_df: DataFrame,
    key: str,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    max_rows: int,
) -> DataFrame:
    """Apply ``step`` to each batch of ``keys_df`` and the part of ``wide_df`` it references, and union the results.

    Each batch has at most ``max_rows`` rows. ``keys_df`` must be materialized, and ``key`` must be unique in
    ``wide_df``. ``step`` may broadcast its batch, since each result is materialized before later batches start.
    Batches are ordered by input file, so each scans only the files it needs.
    """
    if keys_df.count() <= max_rows:
        return step(wide_df, keys_df)

    path = _input_file(wide_df)
    with_files = lookup_join(keys_df, wide_df.select(key, path.alias("_file")), [key])
    numbered = with_position(
        with_files, ["_file", *dict.fromkeys([key, *keys_df.columns])]
    )
    numbered = materialize(
        project(
            numbered, *keys_df.columns, "_file", _wave=f"(position - 1) div {max_rows}"
        )
    )
    bounds = {
        "first_file": "min(_file)",
        "last_file": "max(_file)",
        "lowest": f"min({key})",
        "highest": f"max({key})",
    }

    def run_batch(batch: Row) -> DataFrame:
        in_range = path.between(batch.first_file, batch.last_file) & col(key).between(
            batch.lowest, batch.highest
        )
        batch_df = numbered.filter(f"_wave = {batch['_wave']}").select(keys_df.columns)
        return materialize(step(wide_df.filter(in_range), batch_df))

    jobs = [
        partial(run_batch, batch)
        for batch in aggregate(numbered.groupBy("_wave"), **bounds).collect()
    ]
    results = []
    for start in range(0, len(jobs), MAX_CONCURRENT_BATCHES):
        results += run_in_parallel(
            wide_df.sparkSession, *jobs[start : start + MAX_CONCURRENT_BATCHES]
        )
    return reduce(DataFrame.union, results or [step(wide_df, keys_df.limit(0))])


def _input_file(rows: DataFrame) -> Column:
    """Return each row's input file path, or an empty string if unavailable. Filtering on it skips whole files."""
    try:
        return rows.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return lit("")
