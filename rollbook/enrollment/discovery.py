"""Find each school year's enrollment workbook among an office's files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import SHEET_KEY, TITLE_ROWS
from rollbook.functions.conditions import first_match
from rollbook.functions.paths import depth, leading_segments, name_contains, year_folder
from rollbook.functions.text import comma_separated, quote
from rollbook.operators.columns import aggregate, project
from rollbook.operators.ordering import with_position
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize
from rollbook.sources.archives import open_members
from rollbook.sources.landing import list_files, list_folders
from rollbook.sources.workbooks import read_workbooks

# Enrollment workbook file names contain this phrase. An office publishes one for each of these school years.
WORKBOOK_PHRASE = "table 7"
SCHOOL_YEARS = tuple(range(2012, 2025))

STORE_FOLDER = "enrollment"
YEAR_FOLDER_PATTERN = r"\A(0|-?[1-9][0-9]*)/[^/]*[0-9]{2}\z"
OFFICE_YEAR_KEY = ("office_id", "year_folder")
WORKBOOK_METADATA_COLUMNS = ("state_id", *SHEET_KEY, "path")


def filter_enrollment_files(listing: DataFrame) -> DataFrame:
    """Return the distinct files under the year folders of each office's enrollment store."""
    in_year_folder = (
        f"startswith(path, {quote(STORE_FOLDER + '/')}) AND {depth('path')} >= 3"
    )
    return listing.filter(in_year_folder).selectExpr("office_id", "path").distinct()


def find_data_folders(
    files: DataFrame, year_depth: int, phrase: str = WORKBOOK_PHRASE
) -> DataFrame:
    """Find each year's workbook folders: its direct subfolders, or the year folder itself if it has none.

    The first ``year_depth`` path segments identify the year folder. ``n_files`` counts the files directly in a
    folder, ``n_matches`` counts those whose name contains ``phrase``, and ``path`` is one matching file.
    """
    files_with_folder = project(
        files,
        "office_id",
        "path",
        year_folder=leading_segments("path", year_depth),
        below=f"{depth('path')} - {year_depth}",
        nested="below > 1",
        folder=f"IF(nested, {leading_segments('path', year_depth + 1)}, year_folder)",
        matches=f"below <= 2 AND {name_contains('path', phrase)}",
    )
    folders = aggregate(
        files_with_folder.groupBy(*OFFICE_YEAR_KEY, "folder", "nested"),
        n_files="count_if(below <= 2)",
        n_matches="count_if(matches)",
        path="min(IF(matches, path, NULL))",
    )
    parent_folders = project(
        files_with_folder.filter("nested"), "office_id", folder="year_folder"
    ).distinct()
    return folders.join(parent_folders, ["office_id", "folder"], "left_anti")


def find_store_folders(listing: DataFrame, phrase: str = WORKBOOK_PHRASE) -> DataFrame:
    """Find the data folders in each office's enrollment store."""
    return find_data_folders(
        filter_enrollment_files(listing), year_depth=2, phrase=phrase
    )


def _match_error_conditions(n_matches: str) -> dict[str, str]:
    return {"no_match": f"{n_matches} = 0", "several_matches": f"{n_matches} > 1"}


def workbook_manifest(
    folders: DataFrame, school_years: Sequence[int] = SCHOOL_YEARS
) -> DataFrame:
    """Map each office's sorted data folders to school years by position, unless the counts differ."""
    years_array = (
        f"CAST(array({comma_separated(map(int, school_years))}) AS array<int>)"
    )
    count_mismatch = f"group_size != {len(school_years)}"
    return project(
        with_position(folders, ["folder"], ["office_id"]),
        "office_id",
        "folder",
        position="int(position)",
        school_year=f"IF({count_mismatch}, NULL, try_element_at({years_array}, int(position)))",
        n_matches="n_matches",
        path="IF(n_matches = 1, path, NULL)",
        status=first_match(
            {"count_mismatch": count_mismatch, **_match_error_conditions("n_matches")},
            default="ok",
        ),
    )


def read_archived_sheets(
    archives: DataFrame, files: DataFrame, phrase: str = WORKBOOK_PHRASE
) -> ValidationResult:
    """Read the single enrollment workbook for each office and year from the archives' latest ``files``.

    A downloaded year is quarantined if it has no matching workbook, multiple matches, or an unreadable workbook.
    """
    candidates = materialize(
        _aggregate_candidates(find_data_folders(files, 1, phrase), OFFICE_YEAR_KEY)
    )
    selected_files = materialize(
        files.join(
            candidates.filter("n_matches = 1"), ["office_id", "path"], "left_semi"
        )
    )
    sheets = read_workbooks(
        partial(open_members, archives, selected_files),
        WORKBOOK_METADATA_COLUMNS,
        TITLE_ROWS,
    )

    downloaded = project(
        archives,
        "state_id",
        "office_id",
        "school_year",
        year_folder=year_folder("school_year"),
    )
    invalid_years = project(
        downloaded.distinct().join(candidates, list(OFFICE_YEAR_KEY), "left"),
        "state_id",
        "office_id",
        "school_year",
        reason=first_match(_match_error_conditions("coalesce(n_matches, 0)")),
    ).filter("reason IS NOT NULL")
    return ValidationResult(
        sheets.rows.unionByName(invalid_years, allowMissingColumns=True),
        sheets.columns,
        sheets.evidence,
    )


def discover_workbooks(
    root: str, office_states: DataFrame, phrase: str = WORKBOOK_PHRASE
) -> ValidationResult:
    """Find the single enrollment workbook in each ``<root>/<office_id>/<year folder>``.

    A year folder's name ends in the last two digits of its school year; other folders are skipped. A year is
    quarantined if it has zero or multiple matches, or if its office has no state in ``office_states``.
    """
    office_template = "try_cast(substring_index({}, '/', 1) AS bigint)"
    year_template = "2000 + int(right({}, 2))"
    folders = materialize(
        list_folders(office_states.sparkSession, root, depth=2).filter(
            f"folder RLIKE {quote(YEAR_FOLDER_PATTERN)}"
        )
    )
    files = project(
        list_files(folders, root),
        office_id=office_template.format("location"),
        path="substring(location, instr(location, '/') + 1)",
    )
    data_folders = project(
        find_data_folders(materialize(files), 1, phrase),
        "*",
        school_year=year_template.format("year_folder"),
    )
    office_years = project(
        folders,
        office_id=office_template.format("folder"),
        school_year=year_template.format("folder"),
    ).distinct()
    workbooks = project(
        office_years.join(
            _aggregate_candidates(data_folders, SHEET_KEY), list(SHEET_KEY), "left"
        ).join(office_states, "office_id", "left"),
        *WORKBOOK_METADATA_COLUMNS,
        location="concat(office_id, '/', path)",
        reason=first_match(
            {
                "unknown_office": "state_id IS NULL",
                **_match_error_conditions("coalesce(n_matches, 0)"),
            }
        ),
    )
    return ValidationResult(
        workbooks, (*WORKBOOK_METADATA_COLUMNS, "location"), SHEET_KEY
    )


def _aggregate_candidates(folders: DataFrame, group_key: Sequence[str]) -> DataFrame:
    return aggregate(
        folders.groupBy(*group_key), n_matches="sum(n_matches)", path="min(path)"
    )
