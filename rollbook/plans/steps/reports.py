"""Pipeline steps from report pages to the panel and its regressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.numbers import number_text, strip_number_format
from rollbook.functions.text import comma_separated, quote
from rollbook.models.capacity import MODEL, estimates, yearly_fits
from rollbook.operators.columns import (
    describe,
    map_columns,
    pivot_periods,
    project,
    rename_columns,
    unpivot,
)
from rollbook.operators.joins import lookup_join, prefilter_by_keys
from rollbook.operators.ordering import with_position
from rollbook.plans.study import StudyDataset
from rollbook.reports import pages, panel, profiles
from rollbook.reports.panel import (
    MEASURE_CELLS,
    MEASURES,
    RATIO_COLUMNS,
    REPORT_ROW_KEY,
    STATE_YEAR_KEY,
)
from rollbook.session import materialize


def planned_fragments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the text fragments within their report's planned page range."""
    study = StudyDataset(spark, input_dir)
    fragments = study.read("report_fragments")
    return panel.filter_planned_pages(fragments, study.read("report_plan")).selectExpr(
        *fragments.columns
    )


def all_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the input table rows with the rows extracted from page text."""
    study = StudyDataset(spark, input_dir)
    return (
        study.read("report_rows")
        .drop("landed_at")
        .union(pages.page_tables(study.read("report_fragments")))
    )


def dated_table_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rows of each planned report with that report's state and fiscal year."""
    study = StudyDataset(spark, input_dir)
    joined = lookup_join(
        study.read("report_rows"), study.read("report_plan"), ["report_id"]
    )
    return joined.selectExpr(*REPORT_ROW_KEY, *STATE_YEAR_KEY, "cells")


def named_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the raw cell values of each full-width row into named columns."""
    rows = panel.with_county_label(
        StudyDataset(spark, input_dir)
        .read("report_rows")
        .filter(panel.HAS_REPORT_WIDTH)
    )
    return project(rows, *REPORT_ROW_KEY, "county", **MEASURE_CELLS)


def cells_without_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the named cells, excluding the header rows repeated on every page."""
    return named_cells(spark, input_dir).filter(panel.IS_DATA_ROW)


def bare_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strip commas, units and whitespace from the measures, leaving them as strings."""
    return map_columns(
        cells_without_headers(spark, input_dir), MEASURES, strip_number_format
    )


def summary_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each data row is a report summary rather than a county."""
    return project(
        cells_without_headers(spark, input_dir),
        *REPORT_ROW_KEY,
        "county",
        is_summary=panel.IS_SUMMARY,
    )


def ratios_as_fractions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the two ratios converted from percentages to fractions, and the index on its original scale."""
    measures = (*RATIO_COLUMNS, "fc_index")
    return (
        StudyDataset(spark, input_dir)
        .panel(measures)
        .selectExpr(*REPORT_ROW_KEY, *measures)
    )


def county_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each state's distinct county spellings with the lowercase form used as the join key."""
    raw_names = project(
        StudyDataset(spark, input_dir).panel(measures=()),
        "state_id",
        "county",
        printed="county",
    )
    return panel.lowercase_county_names(raw_names.distinct())


def published_membership(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return published membership with self-descriptive column names."""
    return rename_columns(
        StudyDataset(spark, input_dir).panel(["adm"]),
        {"adm": "adm_published", "fy": "fiscal_year"},
    )


def panel_in_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Number the panel rows in fiscal year order, preserving source order within each year."""
    sort_columns = ["fy", *REPORT_ROW_KEY]
    rows = materialize(StudyDataset(spark, input_dir).panel(measures=()))
    return with_position(rows, sort_columns).selectExpr(
        "position", *sort_columns, "county"
    )


def panel_as_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the panel's measures for result tables, with at most four decimals and 'NA' for nulls."""
    return map_columns(
        StudyDataset(spark, input_dir).panel().selectExpr(*REPORT_ROW_KEY, *MEASURES),
        MEASURES,
        number_text,
    )


def long_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the panel to one row per county row and variable, keeping nulls."""
    return unpivot(StudyDataset(spark, input_dir).panel(), REPORT_ROW_KEY, MEASURES)


def membership_by_year(
    spark: SparkSession, input_dir: str, years: Sequence[int] = profiles.DEFAULT_YEARS
) -> DataFrame:
    """Pivot each county's published membership to one column per requested fiscal year."""
    counties = panel.deduplicate_panel(StudyDataset(spark, input_dir).panel(["adm"]))
    return pivot_periods(counties, ["state_id", "county"], "adm", years)


def data_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the description, non-null count and range of each panel variable."""
    values_sql = comma_separated(
        f"({quote(name)}, {quote(description)})"
        for name, description in panel.MEASURE_DESCRIPTIONS.items()
    )
    dictionary = spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS dictionary(variable, meaning)"
    )
    stats = describe(
        StudyDataset(spark, input_dir).panel(),
        [],
        MEASURES,
        n_values="count({0})",
        lowest="min({0})",
        highest="max({0})",
    )
    return dictionary.join(stats, "variable")


def fiscal_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every fiscal year from the panel's first to its last."""
    return project(
        profiles.get_year_range(StudyDataset(spark, input_dir).panel(measures=())),
        fy="explode(years)",
    )


def panel_of_year(
    spark: SparkSession, input_dir: str, fy: int = profiles.DEFAULT_YEARS[-1]
) -> DataFrame:
    """Return the panel rows for one fiscal year. Other years' reports are filtered out before parsing."""
    study = StudyDataset(spark, input_dir)
    plan = study.read("report_plan").filter(f"fy = {int(fy)}")
    return panel.clean_panel(
        prefilter_by_keys(study.read("report_rows"), plan, ["report_id"]), plan
    ).accepted


def model_inputs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the panel columns used by the regression."""
    return (
        StudyDataset(spark, input_dir)
        .panel(MODEL.variables)
        .selectExpr(*STATE_YEAR_KEY, "county", *MODEL.variables)
    )


def yearly_estimates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the least squares estimates for each state and year, without inference statistics."""
    return estimates(yearly_fits(model_inputs(spark, input_dir)))
