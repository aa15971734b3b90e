"""Pipeline steps that inspect the offices' file listings and downloaded archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment.discovery import WORKBOOK_PHRASE
from rollbook.functions.numbers import total
from rollbook.functions.paths import base_name, name_contains, parent_path, year_folder
from rollbook.operators.columns import aggregate, project
from rollbook.sources.archives import expand_archives
from rollbook.sources.inputs import InputTables


def listed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest listing record for each office and path, with the number of times it was listed."""
    listing = InputTables(spark, input_dir).read("file_listing")
    files = aggregate(
        listing.groupBy("office_id", "path"),
        last="max(struct(modified_at, size_bytes))",
        n_sightings="count(*)",
    )
    return files.selectExpr("office_id", "path", "last.*", "n_sightings")


def candidate_workbooks(
    spark: SparkSession, input_dir: str, phrase: str = WORKBOOK_PHRASE
) -> DataFrame:
    """Return candidate enrollment workbooks: listed files, in any folder, whose name contains ``phrase``."""
    matches = (
        InputTables(spark, input_dir)
        .read("file_listing")
        .filter(name_contains("path", phrase))
    )
    return project(matches, "office_id", "path", file_name=base_name("path")).distinct()


def folder_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the file count and total bytes per office and folder, excluding subfolders."""
    files = project(listed_files(spark, input_dir), "*", folder=parent_path("path"))
    return aggregate(
        files.groupBy("office_id", "folder"),
        n_files="count(*)",
        size_bytes=total("size_bytes"),
    )


def download_folders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the target folder into which each archive is extracted."""
    archives = InputTables(spark, input_dir).read("zip_archives")
    return project(
        archives,
        "archive_id",
        "school_year",
        folder=f"concat(office_id, '/', {year_folder('school_year')})",
    )


def archive_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all archive members before deduplication, plus a rejection reason for each invalid archive."""
    members = expand_archives(InputTables(spark, input_dir).read("zip_archives"))
    return members.selectExpr("archive_id", "path", "size_bytes", "sha256", "reason")
