"""Jobs that clean, profile and validate the published finance reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import cleaning
from rollbook.models.capacity import MIN_SHOWN_ROWS, MODEL
from rollbook.operators import unparsed
from rollbook.plans.study import StudyDataset
from rollbook.reports import audits, manifest, panel, profiles
from rollbook.session import materialize
from rollbook.sources.csv_export import CsvExport
from rollbook.sources.tables import OutputTables


def clean_published_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw report cells into a typed panel of counties by fiscal year.

    Overwrites the ``panel`` table and quarantines rows with the wrong column count.
    """
    study = StudyDataset(spark, input_dir)
    rows = panel.clean_panel(study.read("report_rows"), study.read("report_plan"))
    return OutputTables(spark, output_dir).publish("panel", rows, partition_by=["fy"])


def export_panel_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel as CSV files sorted by fiscal year and source row order, and read them back.

    Overwrites the ``panel_csv`` export.
    """
    rows = materialize(StudyDataset(spark, input_dir).panel())
    export = CsvExport(spark, OutputTables(spark, output_dir).path("panel_csv"))
    export.write(
        rows,
        order=["fy", *panel.REPORT_ROW_KEY],
        columns=["state_id", "county", *panel.MEASURES, "fy"],
    )
    return export.read(never_null=["county"])


def dedupe_published_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate by county and fiscal year, keeping the first source row and flagging conflicting duplicates."""
    return panel.deduplicate_panel(StudyDataset(spark, input_dir).panel())


def published_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the published Statewide, Min and Max rows, unpivoted to one row per variable."""
    return StudyDataset(spark, input_dir).summaries()


def summary_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the minimum, maximum and mean of every variable per state and fiscal year."""
    return profiles.compute_variable_stats(StudyDataset(spark, input_dir).panel())


def approx_measure_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of every variable per fiscal year, across all states."""
    return profiles.compute_variable_percentiles(StudyDataset(spark, input_dir).panel())


def fiscal_year_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which fiscal years in each state are missing or have too few rows to fit a model."""
    return profiles.compute_coverage(
        StudyDataset(spark, input_dir).panel(MODEL.variables),
        MODEL.variables,
        MIN_SHOWN_ROWS,
    )


def capacity_index_by_year(
    spark: SparkSession, input_dir: str, years: Sequence[int] = profiles.DEFAULT_YEARS
) -> DataFrame:
    """Pivot each county's capacity index by the given years and report its change in rank."""
    return profiles.rank_counties_by_index(
        panel.deduplicate_panel(StudyDataset(spark, input_dir).panel(["fc_index"])),
        years,
    )


def check_summaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the extracted data against each report's published Min, Max and Statewide rows."""
    study = StudyDataset(spark, input_dir)
    return audits.validate_summaries(study.summaries(), study.panel())


def explain_statewide_row(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer which aggregation (sum or mean) reproduces each published Statewide value."""
    study = StudyDataset(spark, input_dir)
    return audits.infer_statewide_formulas(study.summaries(), study.panel())


def check_capacity_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each total capacity and index is consistent with the other published values."""
    rows = StudyDataset(spark, input_dir).panel(["fc_pp", "adm", "tot_fc", "fc_index"])
    return audits.validate_capacity(materialize(rows.drop(*panel.STATE_YEAR_KEY)))


def check_prior_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find restatements: prior-year indexes that differ from the value in the previous year's report."""
    rows = StudyDataset(spark, input_dir).panel(["fc_index", "prior_fy_fc_index_pct"])
    return audits.find_restatements(panel.deduplicate_panel(rows))


def audit_page_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each manually maintained page range for missing pages and for table rows outside the range."""
    study = StudyDataset(spark, input_dir)
    return manifest.build_page_range_audit(
        study.read("report_rows"), study.read("report_plan")
    )


def profile_unparsed_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the sheet and report cells that parse to null, and report the most frequent raw text.

    Overwrites the ``unparsed_cells`` table, which lists each such cell with its location.
    """
    study = StudyDataset(spark, input_dir)
    districts = cleaning.parse_measures(
        cleaning.get_labelled_data_rows(study.read("sheet_rows")).filter(
            cleaning.IS_DISTRICT
        )
    )
    county_rows = panel.with_county_label(study.read("report_rows")).filter(
        panel.IS_COUNTY_ROW
    )
    counties = panel.parse_measures(
        panel.filter_planned_pages(county_rows, study.read("report_plan"))
    )

    sheet_outcomes = unparsed.count_parse_outcomes(
        districts,
        "sheet",
        "school_year",
        cleaning.SHEET_ROW_KEY,
        cleaning.MEASURE_CELLS,
    )
    report_outcomes = unparsed.count_parse_outcomes(
        counties, "report", "fy", panel.REPORT_ROW_KEY, panel.MEASURE_CELLS
    )
    outcomes = materialize(sheet_outcomes.unionByName(report_outcomes))
    OutputTables(spark, output_dir).table("unparsed_cells").replace(
        unparsed.unparsed_cells(outcomes)
    )
    return unparsed.profile(outcomes)
