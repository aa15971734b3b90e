"""Helpers for order-insensitive row comparison with floating-point tolerance, and for query plan checks."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.definitions import build_definition_sql
from rollbook.sources.inputs import SCHEMAS

Rows = DataFrame | pa.Table | pd.DataFrame | Iterable[Sequence]


def collect_rows(result: Rows) -> list[tuple]:
    """Collect ``result`` as plain tuples, converting timestamp columns to microseconds."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    elif not isinstance(result, pa.Table):
        return [
            tuple(
                value.item() if isinstance(value, np.generic) else value
                for value in row
            )
            for row in result
        ]
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    actual, expected = collect_rows(actual), collect_rows(expected)
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        """Sort by non-float columns first, so that floating-point error does not reorder rows."""
        float_keys = [
            (row[i] is None, float(f"{row[i] or 0:.7g}")) for i in sorted(float_indices)
        ]
        return [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ], float_keys

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for left, right in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB statement against the input tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(statement).to_arrow_table()


def run_definition(name: str, folder: str | Path) -> pd.DataFrame:
    """Run the SQL definition ``name`` against the tables in ``folder``."""
    return run_sql(build_definition_sql(name), folder).to_pandas()


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {_type_name(dtype.value_type)}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def assert_matches_definition(df: DataFrame, name: str, folder: str | Path) -> int:
    """Assert that column names, types and rows match the SQL definition ``name``, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(build_definition_sql(name), folder)
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows(actual, expected)
    return actual.num_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop join, unpartitioned window or row-at-a-time Python UDF."""
    plan = get_executed_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
