"""Export a table as ordered CSV files that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.numbers import MISSING_TEXT
from rollbook.operators.ordering import with_position
from rollbook.sources.tables import CommitLog, Manifest

# Set the line separator explicitly so that a carriage return inside a field is not parsed as one.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": MISSING_TEXT,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark pads part file numbers to five digits; beyond that, file name order would no longer match row order.
MAX_FILES = 100_000


class CsvExport:
    """A folder of CSV files that each export replaces atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.commits = CommitLog(spark, location)

    def write(
        self, df: DataFrame, order: Sequence[str], columns: Sequence[str]
    ) -> CsvExport:
        """Write ``position`` and ``columns`` sorted by ``order``, so that file name order matches row order.

        The partitions used to number the rows become the output files, so the data is shuffled only once.
        """
        if int(self._spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
            raise ValueError(
                f"an ordered export needs spark.sql.shuffle.partitions of at most {MAX_FILES}"
            )
        numbered = (
            with_position(df, order)
            .selectExpr("position", *columns)
            .sortWithinPartitions("position")
        )
        version = self.commits.next_number()
        numbered.write.options(**CSV_OPTIONS).csv(self.commits.path(version))
        self.commits.finish(
            Manifest(version, numbered.schema.jsonValue(), numbered.columns)
        )
        return self

    @property
    def folder(self) -> str:
        """The folder containing the latest export."""
        return self.commits.path(self._manifest().version)

    def read(self, never_null: Sequence[str] = ()) -> DataFrame:
        """Read the latest export with its schema. In the ``never_null`` string columns, 'NA' is literal text."""
        schema = StructType.fromJson(self._manifest().schema)
        reader = self._spark.read.schema(schema).options(
            **CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.folder).fillna(MISSING_TEXT, list(never_null))

    def _manifest(self) -> Manifest:
        manifest = self.commits.latest()
        if manifest is None:
            raise FileNotFoundError(
                f"nothing has been exported to {self.commits.location}"
            )
        return manifest
