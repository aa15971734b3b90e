"""Build the jobs' input tables from folders of downloaded files. Empty files are included."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import project
from rollbook.sources.landing import list_files, list_folders, open_files


def _partition_value_expr(column: str, data_type: str = "bigint") -> str:
    return (
        f"CAST(regexp_extract('/' || location, '/{column}=([0-9]+)/') AS {data_type})"
    )


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``zip_archives`` from the files ``state_id=<n>/office_id=<n>/school_year=<n>/<any name>.zip``."""
    zip_files = list_files(list_folders(spark, folder, depth=2), folder).filter(
        "endswith(lower(location), '.zip')"
    )
    return project(
        open_files(
            zip_files,
            folder,
            lambda _, stream: [(stream.read(),)],
            pa.schema({"content": pa.binary()}),
        ),
        archive_id="xxhash64(location)",
        state_id=_partition_value_expr("state_id"),
        office_id=_partition_value_expr("office_id"),
        school_year=_partition_value_expr("school_year", "int"),
        landed_at="modified_at",
        content="content",
    )


def scan_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``file_listing`` by recursively listing the ``office_id=<n>`` folders, without opening any files."""
    office_folders = list_folders(spark, folder, depth=1).filter(
        "startswith(folder, 'office_id=')"
    )
    return project(
        list_files(office_folders, folder),
        office_id=_partition_value_expr("office_id"),
        path="substring(location, instr(location, '/') + 1)",
        size_bytes="size_bytes",
        modified_at="modified_at",
    )
