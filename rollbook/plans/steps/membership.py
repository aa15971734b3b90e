"""Pipeline steps from district rows to county averages and membership discrepancies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import counties, identity, ledger, series
from rollbook.enrollment.cleaning import SHEET_ROW_KEY
from rollbook.enrollment.counties import COUNTY_KEY, COUNTY_YEAR_KEY
from rollbook.functions.numbers import to_whole, total
from rollbook.operators.columns import aggregate, project
from rollbook.plans.study import StudyDataset
from rollbook.reconciliation.comparison import (
    COMPARISON_COLUMNS,
    COUNTY_FY_KEY,
    IS_DISCREPANCY,
    with_county_ids,
)
from rollbook.reports.panel import REPORT_ROW_KEY


def _get_adjusted_membership(
    study: StudyDataset, entries: DataFrame, delta_column: str
) -> DataFrame:
    adjusted = ledger.apply_ledger(study.backfilled().filter(identity.HAS_ID), entries)
    return adjusted.selectExpr(
        *SHEET_ROW_KEY, "district_id", "adm_tot", delta_column, "adm_adjusted"
    )


def after_transfers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return district membership with only the transfers applied."""
    study = StudyDataset(spark, input_dir)
    return _get_adjusted_membership(
        study,
        ledger.build_transfer_entries(study.read("pupil_transfers")),
        "transfer_delta",
    )


def after_additions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return district membership with only the staged adjustments applied."""
    study = StudyDataset(spark, input_dir)
    return _get_adjusted_membership(
        study,
        ledger.build_adjustment_entries(study.read("pupil_adjustments")),
        "adjustment_delta",
    )


def unadjusted_county_sums(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum membership by county and year without applying the ledger. Nulls are ignored."""
    study = StudyDataset(spark, input_dir)
    district_years = series.unpack(
        counties.with_county(study.membership.series, study.key_rules)
    )
    return aggregate(district_years.groupBy(*COUNTY_YEAR_KEY), adm=total("adm_tot"))


def totals_of_known_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return yearly totals for the counties in the crosswalk."""
    return StudyDataset(spark, input_dir).membership.known_totals.selectExpr(
        *COUNTY_YEAR_KEY, "adm"
    )


def totals_of_unknown_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the yearly totals that are dropped because their county id is not in the crosswalk."""
    membership = StudyDataset(spark, input_dir).membership
    crosswalk_keys = membership.crosswalk.selectExpr(*COUNTY_KEY).distinct()
    return membership.totals.join(
        crosswalk_keys, list(COUNTY_KEY), "left_anti"
    ).selectExpr(*COUNTY_YEAR_KEY, "adm")


def rolling_county_means(
    spark: SparkSession, input_dir: str, window_rows: int = counties.WINDOW_ROWS
) -> DataFrame:
    """Return yearly totals and row-based rolling means for all counties, including those not in the crosswalk."""
    return counties.compute_rolling_averages(
        StudyDataset(spark, input_dir).membership.totals, window_rows
    ).drop("fy")


def whole_county_means(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each three-year mean with the integer used for comparison, rounded half to even."""
    averages = StudyDataset(spark, input_dir).membership.averages()
    return project(
        averages, *COUNTY_YEAR_KEY, "adm_calculated", whole=to_whole("adm_calculated")
    )


def fiscal_years_of_sheets(
    spark: SparkSession, input_dir: str, year_shift: int = counties.YEAR_SHIFT
) -> DataFrame:
    """Map each sheet to the first fiscal year it contributes to."""
    sheets = (
        StudyDataset(spark, input_dir)
        .read("sheet_rows")
        .selectExpr("state_id", "office_id", "school_year")
        .distinct()
    )
    return project(sheets, "*", fy=counties.fiscal_year(year_shift))


def matched_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join published membership to county ids by name, dropping unmatched names."""
    study = StudyDataset(spark, input_dir)
    matched = with_county_ids(study.panel(["adm"]), study.crosswalk())
    return matched.selectExpr(
        *REPORT_ROW_KEY, "state_id", "county", "adm", "fy", "county_id"
    )


def paired_memberships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return published and recomputed membership, joined on county and fiscal year."""
    return (
        StudyDataset(spark, input_dir)
        .comparison()
        .selectExpr(*REPORT_ROW_KEY, *COUNTY_FY_KEY, "adm", "adm_calculated")
    )


def membership_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each matched row's difference, in pupils and as a percentage of the published value."""
    return (
        StudyDataset(spark, input_dir)
        .comparison()
        .selectExpr(*REPORT_ROW_KEY, "county_id", "diff", "pct_diff")
    )


def discrepancies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the matched rows whose difference is neither zero nor null."""
    return (
        StudyDataset(spark, input_dir)
        .comparison()
        .filter(IS_DISCREPANCY)
        .selectExpr(*COMPARISON_COLUMNS)
    )
