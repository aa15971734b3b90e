"""Helpers for many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.text import comma_separated
from rollbook.operators.columns import aggregate, project
from rollbook.session import materialize

# With a few numeric columns, this many rows take tens of megabytes, which is small enough to broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def _key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash of ``keys`` cast to their types in ``df``, since equal values of other types hash differently."""
    dtypes = dict(df.dtypes)
    return f"xxhash64({comma_separated(f'try_cast({key} AS {dtypes[key]})' for key in keys)}) AS _key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. That rules out the most common case here: ``lookup_df`` has just been
    aggregated by ``keys``, or the result is aggregated by them next. Adding the key hash to the join keys
    forces a dedicated shuffle. Spark still broadcasts a side that it considers small enough.
    """
    key_hash = _key_hash(df, keys)
    joined = df.selectExpr("*", key_hash).join(
        lookup_df.selectExpr("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, and a sort-merge join otherwise.

    ``df`` is counted, so it should be materialized, and it should have only a few numeric columns.
    Without the hint, Spark would shuffle the large side before discovering that this one is small.
    """
    return df.hint("broadcast" if df.count() <= max_rows else "merge")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` occur in ``keys_df``, without shuffling ``df`` if there are few such keys.

    Only 64-bit hashes are compared, which bounds the broadcast size. A rare hash collision lets through all
    rows of another key, so the caller must tolerate false positives.
    """
    key_hash = _key_hash(df, keys)
    hashes = broadcast_if_small(materialize(keys_df.selectExpr(key_hash).distinct()))
    return (
        df.selectExpr("*", key_hash)
        .join(hashes, "_key_hash", "left_semi")
        .drop("_key_hash")
    )


def with_single_row(
    df: DataFrame, single_row_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from a DataFrame with at most one row, such as a global aggregate, to every row of ``df``."""
    with_struct = df.withColumn(
        "_single",
        single_row_df.selectExpr(f"struct({comma_separated(columns)})").scalar(),
    )
    return with_struct.selectExpr("*", "inline(array(_single))").drop("_single")


def with_percent_of_group(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: ``value`` as a percentage of its group's sum, or null if that sum is 0.

    The sums are aggregated and joined back, because a window would put each group in a single task.
    ``df`` is read twice.
    """
    sums = aggregate(df.groupBy(*keys), _group_sum=f"sum({value})")
    result = project(
        lookup_join(df, sums, keys),
        "*",
        **{output_col: f"try_divide(100 * {value}, _group_sum)"},
    )
    return result.drop("_group_sum")
