"""Input tables, each stored as a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.text import quote
from rollbook.operators.columns import aggregate, project

SCHEMAS = {
    "sheet_rows": """state_id bigint, office_id bigint, school_year int, row_no int,
        cells array<string>, landed_at timestamp""",
    "sheet_reissues": """state_id bigint, office_id bigint, school_year int, edition int, row_no int,
        cells array<string>, landed_at timestamp""",
    "zip_archives": """archive_id bigint, state_id bigint, office_id bigint, school_year int,
        landed_at timestamp, content binary""",
    "file_listing": "office_id bigint, path string, size_bytes bigint, modified_at timestamp",
    "report_plan": "report_id bigint, state_id bigint, office_id bigint, fy int, first_page int, last_page int",
    "report_rows": "report_id bigint, page int, row_no int, cells array<string>, landed_at timestamp",
    "report_fragments": "report_id bigint, page int, x0 double, x1 double, y double, text string",
    "report_pdfs": "report_id bigint, landed_at timestamp, content binary",
    "key_rules": "rule_id bigint, state_id bigint, kind string, lookup string, target string",
    "pupil_transfers": """transfer_id bigint, state_id bigint, school_year int,
        from_id string, to_id string, amount double""",
    "pupil_adjustments": """adjustment_id bigint, state_id bigint, stage int, priority int,
        district_id string, school_year int, delta double""",
}


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


class InputTables:
    """A folder of input tables, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path would have to be a folder; a glob pattern also matches a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, *names: str) -> None:
        """Validate the tables, raising one error that lists all missing tables, missing columns and type mismatches."""
        problems = [problem for name in names for problem in self._problems(name)]
        if problems:
            raise InputError("; ".join(problems))

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(self.spark.read.parquet(self._path(name)).dtypes)
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]
        return [
            f"{name}.{column} is {actual_types.get(column, 'absent')}, expected {expected_type}"
            for column, expected_type in self.read(name).dtypes
            if actual_types.get(column) != expected_type
        ]

    def fingerprints(self, *names: str) -> dict[str, str]:
        """Hash each table's file paths, sizes and modification times for change detection."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listings = [
            project(
                reader.load(self._path(name)), "* EXCEPT (content)", name=quote(name)
            )
            for name in names
        ]
        hash_exprs = {
            name: f"bit_xor(xxhash64(*)) FILTER (WHERE name = {quote(name)})"
            for name in names
        }
        return dict(
            zip(
                names,
                map(
                    str,
                    aggregate(reduce(DataFrame.union, listings), **hash_exprs).first(),
                ),
            )
        )
