"""Helpers for running Python tasks on partitions and batches of bounded size and capturing their results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tasks allocate tens of bytes of arrays per byte of text, so Spark's 64 MB default is too large.
BATCH_BYTES = 4 * 2**20

# Above this many logical partitions, each task processes several sequentially.
MAX_TASKS = 100_000


def corpus_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a corpus job's entry point to configure its SparkSession. Operators never change the config themselves.

    Shuffle files are cleaned up eagerly while the job materializes intermediate results. The Arrow batch size limit
    stays set after the call because the result is evaluated lazily. A user-configured limit is not overridden.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
            spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
        previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            result = job(spark, *args, **kwargs)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
        # Build a new plan: plans capture the cleanup setting at creation, and this one may run more than once.
        return result.select("*")

    return wrapper


def count_partitions(total_size: float, partition_size: float) -> int:
    """Return the number of partitions of about ``partition_size`` needed for ``total_size``, at least 1."""
    return max(1, math.ceil(total_size / partition_size))


def one_task_per_part(df: DataFrame, n_partitions: int) -> GroupedData:
    """Repartition and group directly by the integer ``part`` column.

    Hash partitioning would assign several groups to some tasks and leave others idle.
    """
    return df.repartitionById(min(n_partitions, MAX_TASKS), "part").groupBy("part")


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[list]],
    output_schema: pa.Schema,
) -> DataFrame:
    """Add the ``output_schema`` columns, which ``compute`` yields as a list for each batch of ``input_col``.

    Only ``input_col`` is sent to the Python workers. The UDF is marked non-deterministic so that a downstream filter
    on its result does not make Spark evaluate it twice. Existing columns with the same names are overwritten.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.record_batch(columns, schema=output_schema).to_struct_array()

    compute_udf = arrow_udf(
        process_batches, from_arrow_schema(output_schema)
    ).asNondeterministic()
    temp_col = temp_column_name()
    computed = df.withColumn(temp_col, compute_udf(input_col))
    return computed.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)
