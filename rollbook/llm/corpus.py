"""Read corpus tables, each a Parquet file or folder named ``<table>.parquet``, and tokenize their text."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, coalesce, col, lit, split, translate

from rollbook.sources.folders import HadoopFolder

# Tables in this size range benefit from multiple cores, but a single such file has one row group and runs as one task.
REPARTITION_SIZE_RANGE = range(2**20, 2**26)

# Broadcasting verdicts for this many documents takes about 60 MB. Above this limit, use a shuffle join.
MAX_BROADCAST_VERDICTS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    corpus_folder = HadoopFolder(spark, folder)
    df = spark.read.parquet(f"{corpus_folder.location}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = corpus_folder.size(f"{name}.parquet")
    return (
        df.repartition(parallelism)
        if size_bytes in REPARTITION_SIZE_RANGE and len(df.inputFiles()) == 1
        else df
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that reads ``doc_id`` and ``text``, and return the input columns even if it reuses their names."""
    safe_names = [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens, matching ``bytes.split`` inside tasks."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")
