"""Parse the raw cells of finance reports into typed county rows and summary rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.numbers import percent_to_fraction, strip_number_format
from rollbook.functions.text import is_one_of, comma_separated
from rollbook.operators.columns import (
    assign,
    cells_by_name,
    map_columns,
    parse_numbers,
    project,
    unpivot,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import first_per_group
from rollbook.operators.screening import ValidationResult

# The measures that follow the county name in a report, left to right, with their descriptions.
MEASURE_DESCRIPTIONS = {
    "rev_pp": "Own revenue per pupil",
    "prop_pp": "Property per pupil",
    "sales_pp": "Taxable sales per pupil",
    "pci": "Income per head",
    "res_farm_assess_ratio_pct": "Residential and farm share of assessment, as a fraction",
    "adm_pop_ratio_pct": "Pupils' share of the population, as a fraction",
    "fc_pp": "Fiscal capacity per pupil",
    "adm": "Average daily membership",
    "tot_fc": "Total fiscal capacity",
    "fc_index": "Percent of the report's total capacity",
    "prior_fy_fc_index_pct": "Percent of the total capacity one year earlier",
}
MEASURES = tuple(MEASURE_DESCRIPTIONS)
MEASURE_CELLS = cells_by_name("cells", MEASURES)

# These are printed as percentages and stored as fractions. The two indexes keep their printed scale.
RATIO_COLUMNS = ("res_farm_assess_ratio_pct", "adm_pop_ratio_pct")

# First-cell values that identify repeated headers and the report's own summary rows.
HEADER_LABELS = ("County Area", "")
SUMMARY_LABELS = ("Statewide", "Min", "Max")

PAGE_KEY = ("report_id", "page")
REPORT_ROW_KEY = (*PAGE_KEY, "row_no")
STATE_YEAR_KEY = ("state_id", "fy")
PANEL_KEY = ("state_id", "county", "fy")

HAS_REPORT_WIDTH = f"(size(cells) = {len(MEASURES) + 1})"
IN_PAGE_RANGE = "(page BETWEEN first_page AND last_page)"
IS_SUMMARY = is_one_of("county", SUMMARY_LABELS)
IS_DATA_ROW = f"(county IS NOT NULL AND NOT {is_one_of('county', HEADER_LABELS)})"
IS_COUNTY_ROW = f"({HAS_REPORT_WIDTH} AND {IS_DATA_ROW} AND NOT {IS_SUMMARY})"


def filter_planned_pages(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Keep the rows within their report's page range, and add the report's ``state_id`` and ``fy``."""
    rows_with_plan = lookup_join(rows, plan.drop("office_id"), ["report_id"])
    return rows_with_plan.filter(IN_PAGE_RANGE).drop("first_page", "last_page")


def with_county_label(report_rows: DataFrame) -> DataFrame:
    """Add the first cell, unchanged, as ``county``."""
    return project(report_rows, "*", county="get(cells, 0)")


def parse_measures(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Parse the given ``measures`` from each row's ``cells`` and add them as double columns."""
    parsed = parse_numbers(
        rows,
        {measure: strip_number_format(MEASURE_CELLS[measure]) for measure in measures},
    )
    return map_columns(
        parsed,
        [ratio for ratio in RATIO_COLUMNS if ratio in measures],
        percent_to_fraction,
    )


def parse_report_rows(
    report_rows: DataFrame,
    plan: DataFrame | None,
    measures: Sequence[str] = MEASURES,
    carry: Sequence[str] = (),
) -> ValidationResult:
    """Parse the county and summary rows of planned pages. Rows of the wrong width are quarantined.

    Only the given ``measures`` are parsed. Parsing runs before the join so that any shuffle moves numbers
    rather than strings. The ``carry`` columns of ``report_rows`` are passed through. Pass ``None`` as
    ``plan`` if the rows already come from ``filter_planned_pages``.
    """
    labelled = with_county_label(report_rows).filter(
        f"{IS_DATA_ROW} OR NOT {HAS_REPORT_WIDTH}"
    )
    parsed = project(
        parse_measures(labelled, measures),
        *REPORT_ROW_KEY,
        *(STATE_YEAR_KEY if plan is None else ()),
        "county",
        *measures,
        *carry,
        reason=f"IF({HAS_REPORT_WIDTH}, NULL, 'wrong_width')",
        cells=f"IF({HAS_REPORT_WIDTH}, NULL, cells)",
    )
    return ValidationResult(
        parsed if plan is None else filter_planned_pages(parsed, plan),
        columns=(*REPORT_ROW_KEY, *STATE_YEAR_KEY, "county", *measures, *carry),
        evidence=(*REPORT_ROW_KEY, *STATE_YEAR_KEY, *carry, "cells"),
    )


def clean_panel(
    report_rows: DataFrame,
    plan: DataFrame | None,
    measures: Sequence[str] = MEASURES,
    carry: Sequence[str] = (),
) -> ValidationResult:
    """Return the county rows from ``parse_report_rows``, without deduplicating them."""
    return parse_report_rows(report_rows, plan, measures, carry).accepting(
        f"NOT {IS_SUMMARY}"
    )


def unpivot_summaries(figures: DataFrame) -> DataFrame:
    """Unpivot the summary rows in ``figures`` to one row per variable."""
    unpivoted = unpivot(
        figures.filter(IS_SUMMARY),
        [*REPORT_ROW_KEY, *STATE_YEAR_KEY, "county"],
        MEASURES,
    )
    return unpivoted.selectExpr(
        *REPORT_ROW_KEY, "variable", *STATE_YEAR_KEY, "county AS label", "value"
    )


def lowercase_county_names(panel: DataFrame) -> DataFrame:
    """Lowercase the county names, the normalization applied before any match by name."""
    return assign(panel, county="lower(county)")


def deduplicate_panel(panel: DataFrame) -> DataFrame:
    """Keep the first row per county and year in report order, and flag duplicates with conflicting values."""
    measures = [measure for measure in MEASURES if measure in panel.columns]
    measures_struct = f"struct({comma_separated(measures)})"
    deduplicated = first_per_group(
        lowercase_county_names(panel),
        PANEL_KEY,
        REPORT_ROW_KEY,
        measures,
        n_printed="count(*)",
        conflicting=f"min({measures_struct}) != max({measures_struct})",
    )
    return deduplicated.drop("page", "row_no")
