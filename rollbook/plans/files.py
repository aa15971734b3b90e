"""Jobs that land, discover and parse the source files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import discovery
from rollbook.enrollment.cleaning import (
    MEASURES,
    SHEET_KEY,
    SHEET_ROW_KEY,
    TITLE_ROWS,
    clean_sheets,
)
from rollbook.functions.paths import leading_segments
from rollbook.operators.columns import aggregate, project
from rollbook.operators.screening import ValidationResult
from rollbook.reports import manifest, pages
from rollbook.session import materialize
from rollbook.sources import archives, landing, pdfs, workbooks
from rollbook.sources.inputs import InputTables
from rollbook.sources.tables import OutputTables


def land_archives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each archive into its office's school-year folder and catalog the extracted files.

    Writes the files to ``files/<office_id>/<year folder>``. Overwrites ``landed_files``, quarantining
    invalid archives, and ``file_catalog``, which is built by listing the folders.
    """
    outputs = OutputTables(spark, output_dir)
    zip_archives = InputTables(spark, input_dir).read("zip_archives")
    root = outputs.path("files")
    latest_files = outputs.publish(
        "landed_files", archives.get_latest_files(zip_archives)
    )
    written_files = materialize(
        landing.write_files(zip_archives, latest_files, root).select(
            "office_id", "path", "location"
        )
    )
    listing = landing.list_files(
        project(written_files, folder=leading_segments("location", 2)).distinct(), root
    )
    metadata = latest_files.drop("size_bytes", "member_no").join(
        written_files, ["office_id", "path"]
    )
    return outputs.publish(
        "file_catalog", metadata.join(listing, "location")
    ).selectExpr(*archives.FILE_COLUMNS)


def read_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    skip_rows: int = TITLE_ROWS,
) -> DataFrame:
    """Parse the first sheet of every workbook in the archives into rows of text cells.

    Overwrites the ``workbook_rows`` table and quarantines unreadable and legacy-format workbooks.
    """
    zip_archives = InputTables(spark, input_dir).read("zip_archives")
    workbook_files = materialize(
        archives.get_latest_files(zip_archives).accepted.filter(workbooks.IS_WORKBOOK)
    )
    sheets = workbooks.read_workbooks(
        partial(archives.open_members, zip_archives, workbook_files),
        [*SHEET_KEY, "path"],
        skip_rows,
    )
    rows = OutputTables(spark, output_dir).publish("workbook_rows", sheets)
    return rows.selectExpr("office_id", "path", "row_no", "school_year", "cells")


def folders_to_districts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    root: str | None = None,
    phrase: str = discovery.WORKBOOK_PHRASE,
) -> DataFrame:
    """Discover, parse and clean enrollment workbooks that are already extracted into folders.

    Reads ``<root>/<office_id>/<year folder>``, where ``root`` defaults to ``files`` in the input folder. Each office
    is assigned its minimum ``state_id`` in ``zip_archives``. Overwrites ``folder_workbooks``, ``folder_sheets`` and
    ``folder_districts``, quarantining years without exactly one workbook, unreadable workbooks and rows with an
    unrecognized column count, respectively.
    """
    inputs = InputTables(spark, input_dir)
    outputs = OutputTables(spark, output_dir)
    root = root or f"{inputs.folder}/files"
    office_states = aggregate(
        inputs.read("zip_archives").groupBy("office_id"), state_id="min(state_id)"
    )
    workbook_files = outputs.publish(
        "folder_workbooks", discovery.discover_workbooks(root, office_states, phrase)
    )

    # Repartition explicitly: the manifest is far smaller than the files it lists, so its size understates the work.
    open_workbooks = partial(
        landing.open_files,
        workbook_files.repartition(spark.sparkContext.defaultParallelism),
        root,
    )
    sheets = workbooks.read_workbooks(
        open_workbooks, discovery.WORKBOOK_METADATA_COLUMNS, TITLE_ROWS
    )
    districts = clean_sheets(
        outputs.publish("folder_sheets", sheets),
        inputs.read("key_rules"),
        carry=["path"],
    )
    stored_districts = outputs.publish(
        "folder_districts", districts, partition_by=["school_year"]
    )
    return stored_districts.selectExpr(
        *SHEET_ROW_KEY, "path", "state_id", "district_id", "name", *MEASURES
    )


def resolve_data_dirs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the folders in each office's file store that contain a school year's workbooks."""
    folders = discovery.find_store_folders(
        InputTables(spark, input_dir).read("file_listing")
    )
    return folders.selectExpr("office_id", "folder", "year_folder", "nested", "n_files")


def build_workbook_manifest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    phrase: str = discovery.WORKBOOK_PHRASE,
    school_years: Sequence[int] = discovery.SCHOOL_YEARS,
) -> DataFrame:
    """Select each data folder's enrollment workbook and assign it a school year by sort position.

    Overwrites the ``workbook_manifest`` table and quarantines folders that cannot be matched reliably.
    """
    folders = discovery.find_store_folders(
        InputTables(spark, input_dir).read("file_listing"), phrase
    )
    entries = discovery.workbook_manifest(folders, school_years)
    return _publish_manifest(
        OutputTables(spark, output_dir), "workbook_manifest", entries
    )


def build_report_manifest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign fiscal years and page ranges to each office's report files by sort position.

    Overwrites the ``report_manifest`` table and quarantines offices whose file count does not match the plan.
    """
    inputs = InputTables(spark, input_dir)
    entries = manifest.report_manifest(
        inputs.read("file_listing"), inputs.read("report_plan")
    )
    return _publish_manifest(
        OutputTables(spark, output_dir), "report_manifest", entries
    )


def _publish_manifest(
    outputs: OutputTables, name: str, entries: DataFrame
) -> DataFrame:
    """Write the manifest entries with status 'ok', quarantine the rest, and return the union of both."""
    validated = ValidationResult(
        project(entries, "*", reason="nullif(status, 'ok')"),
        entries.columns,
        entries.columns,
    )
    table = outputs.table(name).replace(validated)
    return table.read().unionByName(table.quarantine().drop("reason"))


def assemble_page_tables(
    spark: SparkSession,
    input_dir: str,
    line_gap: float = pages.LINE_GAP,
    min_fragments: int = pages.MIN_LINE_FRAGMENTS,
) -> DataFrame:
    """Reconstruct the table on every report page from its positioned text fragments."""
    return pages.page_tables(
        InputTables(spark, input_dir).read("report_fragments"), line_gap, min_fragments
    )


def extract_pdf_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the table on each PDF page listed in the report plan as rows of text cells.

    Overwrites the ``pdf_tables`` table and quarantines files that are missing, truncated or not readable as PDF.
    """
    inputs = InputTables(spark, input_dir)
    fragments = pdfs.extract_pdf_fragments(
        inputs.read("report_pdfs"), inputs.read("report_plan")
    ).materialized()
    lines = pages.page_tables(fragments.accepted)
    rows = lines.unionByName(fragments.quarantined, allowMissingColumns=True)
    return OutputTables(spark, output_dir).publish(
        "pdf_tables", ValidationResult(rows, lines.columns, fragments.evidence)
    )


def planned_page_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the table on each page listed in the report plan, using text fragments from an upstream extractor.

    Overwrites the ``planned_tables`` table and quarantines planned pages that yield no table.
    """
    inputs = InputTables(spark, input_dir)
    tables = pages.planned_tables(
        inputs.read("report_fragments"), inputs.read("report_plan")
    )
    return OutputTables(spark, output_dir).publish("planned_tables", tables)
