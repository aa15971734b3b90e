"""Parse the text cells of enrollment sheets into one typed row per district and school year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.enrollment.rules import get_id_overrides
from rollbook.functions.text import contains_any, pad_key, trim_cell
from rollbook.operators.columns import (
    assign,
    cells_by_name,
    compute_once,
    parse_numbers,
    project,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.screening import ValidationResult

# Numeric columns in sheet order: the grades, special education and their total.
MEASURES = (
    "adm_k",
    "adm_1st",
    "adm_2nd",
    "adm_3rd",
    "adm_4th",
    "adm_5th",
    "adm_6th",
    "adm_7th",
    "adm_8th",
    "adm_9th",
    "adm_10th",
    "adm_11th",
    "adm_12th",
    "adm_special",
    "adm_tot",
)
GRADES = MEASURES[:-1]
TOTAL_ONLY = ("adm_tot",)
MEASURE_CELLS = cells_by_name("cells", MEASURES)

# Phrases that mark a row as a total, a legend or a caption rather than a district.
NON_DISTRICT_PHRASES = (
    "grand total",
    "special school district",
    "average daily membership",
)

TITLE_ROWS = 4
HEADER_ROW = TITLE_ROWS + 1
WIDTH_WITHOUT_ID = len(MEASURES) + 1
WIDTH_WITH_ID = len(MEASURES) + 2
ID_WIDTH = 3

SHEET_KEY = ("office_id", "school_year")
SHEET_ROW_KEY = (*SHEET_KEY, "row_no")

IS_DATA_ROW = f"row_no > {HEADER_ROW}"
HAS_KNOWN_WIDTH = f"size(cells) IN ({WIDTH_WITHOUT_ID}, {WIDTH_WITH_ID})"
IS_DISTRICT = f"(name IS NOT NULL AND NOT {contains_any('name', NON_DISTRICT_PHRASES)})"


def with_labels(sheets: DataFrame) -> DataFrame:
    """Add each row's lower-cased ``name`` and its ``printed_id``.

    The layout is inferred from the row width. Both columns are null for an unknown width.
    """
    cells = cells_by_name("cells", ("printed_id", "name", *MEASURES))
    return compute_once(
        sheets,
        printed_id=trim_cell(
            f"IF(size(cells) = {WIDTH_WITH_ID}, {cells['printed_id']}, NULL)"
        ),
        name=trim_cell(f"IF({HAS_KNOWN_WIDTH}, lower({cells['name']}), NULL)"),
    )


def get_labelled_data_rows(sheets: DataFrame) -> DataFrame:
    """Return the rows below the header, with ``name`` and ``printed_id`` added."""
    return with_labels(sheets.filter(IS_DATA_ROW))


def parse_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the given ``measures`` from ``cells`` and add them as double columns."""
    return parse_numbers(df, {measure: MEASURE_CELLS[measure] for measure in measures})


def parse_sheets(
    sheets: DataFrame, measures: Sequence[str] = MEASURES, carry: Sequence[str] = ()
) -> ValidationResult:
    """Return one row per listed district, with its reported name and id. Rows of unknown width are quarantined.

    Only the given ``measures`` are parsed. The ``carry`` columns of ``sheets`` are passed through.
    """
    labelled = get_labelled_data_rows(sheets).filter(
        f"{IS_DISTRICT} OR NOT {HAS_KNOWN_WIDTH}"
    )
    columns = [*SHEET_ROW_KEY, "state_id", "district_id", "name", *measures, *carry]
    parsed = project(
        project(
            parse_measures(labelled, measures),
            "*",
            district_id=pad_key("printed_id", ID_WIDTH),
        ),
        *columns,
        reason=f"IF({HAS_KNOWN_WIDTH}, NULL, 'unknown_width')",
        cells=f"IF({HAS_KNOWN_WIDTH}, NULL, cells)",
    )
    return ValidationResult(
        parsed, columns, evidence=[*SHEET_ROW_KEY, "state_id", *carry, "cells"]
    )


def apply_id_overrides(districts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Override ``district_id``, even when null, wherever a manual rule matches the district's state and name."""
    with_overrides = lookup_join(
        districts, get_id_overrides(key_rules), ["state_id", "name"], "left"
    )
    return assign(with_overrides, district_id="coalesce(ruled_id, district_id)").drop(
        "ruled_id"
    )


def clean_sheets(
    sheets: DataFrame,
    key_rules: DataFrame,
    measures: Sequence[str] = MEASURES,
    carry: Sequence[str] = (),
) -> ValidationResult:
    """Run ``parse_sheets`` and apply the manual id overrides."""
    parsed = parse_sheets(sheets, measures, carry)
    return ValidationResult(
        apply_id_overrides(parsed.rows, key_rules), parsed.columns, parsed.evidence
    )
