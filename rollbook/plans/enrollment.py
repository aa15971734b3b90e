"""Jobs that recompute county membership from the district sheets and run data quality checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.enrollment import (
    audits,
    breaks,
    counties,
    forecast,
    identity,
    layouts,
    ledger,
    linking,
    series,
    suppression,
)
from rollbook.enrollment.cleaning import MEASURES, SHEET_ROW_KEY, clean_sheets
from rollbook.enrollment.counties import COUNTY_YEAR_KEY, WINDOW_ROWS, YEAR_SHIFT
from rollbook.enrollment.membership import Membership
from rollbook.functions.text import parent_key
from rollbook.operators.joins import lookup_join
from rollbook.plans.study import StudyDataset
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables


def clean_enrollment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize both sheet layouts into one typed table of districts by school year.

    Overwrites the ``districts`` table and quarantines rows with an unrecognized column count.
    """
    study = StudyDataset(spark, input_dir)
    districts = clean_sheets(study.read("sheet_rows"), study.key_rules)
    return OutputTables(spark, output_dir).publish(
        "districts", districts, partition_by=["school_year"]
    )


def district_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct pair of district name and id, with the years in which it appears."""
    return StudyDataset(spark, input_dir).directory()


def build_crosswalk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the mapping from county name to county id used to join reports to sheets.

    Overwrites the ``crosswalk`` table.
    """
    return OutputTables(spark, output_dir).publish(
        "crosswalk", StudyDataset(spark, input_dir).crosswalk()
    )


def backfill_district_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backfill missing district ids by name from other years, producing one row per matching id."""
    rows = StudyDataset(spark, input_dir).backfilled()
    county_id_expr = f"{parent_key('district_id')} AS county_id"
    return rows.selectExpr(
        *SHEET_ROW_KEY,
        "district_id",
        "state_id",
        "name",
        county_id_expr,
        "backfilled",
        "adm_tot",
    )


def adjust_enrollment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apply the ledger's transfers and staged adjustments to every district row that has an id."""
    study = StudyDataset(spark, input_dir)
    adjusted = ledger.apply_ledger(
        study.backfilled().filter(identity.HAS_ID), study.ledger
    )
    return adjusted.selectExpr(
        *SHEET_ROW_KEY,
        "district_id",
        "state_id",
        "adm_tot",
        "transfer_delta",
        "adjustment_delta",
        "adm_adjusted",
    )


def county_year_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum adjusted membership by county and school year, assigning state-run districts to their host counties."""
    return StudyDataset(spark, input_dir).membership.totals.selectExpr(
        *COUNTY_YEAR_KEY, "adm", "n_rows", "n_missing"
    )


def county_rolling_adm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    window_rows: int = WINDOW_ROWS,
    year_shift: int = YEAR_SHIFT,
) -> DataFrame:
    """Compute each county's rolling average membership (three years by default) for every fiscal year.

    Overwrites the ``county_adm`` table.
    """
    averages = StudyDataset(spark, input_dir).membership.averages(
        window_rows, year_shift
    )
    return OutputTables(spark, output_dir).publish(
        "county_adm", averages, partition_by=["fy"]
    )


def county_adm_bridge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each county's yearly total into reported, backfilled, reassigned, transferred and added pupils."""
    totals = StudyDataset(spark, input_dir).membership.totals
    return totals.selectExpr(
        *COUNTY_YEAR_KEY,
        "reported",
        "backfilled",
        "reassigned",
        "transferred",
        "added",
        "adm",
    )


def calendar_rolling_adm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each county's rolling average over three calendar years, interpolating years with no sheet."""
    return counties.compute_calendar_averages(
        StudyDataset(spark, input_dir).membership.known_totals
    )


def rolling_adm_by_grade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each county's yearly total and three-year rolling average by grade."""
    study = StudyDataset(spark, input_dir)
    membership = Membership(
        study.printed_districts(MEASURES), study.key_rules, study.ledger, MEASURES
    )
    return counties.compute_grade_averages(
        membership.series, study.key_rules, membership.crosswalk
    )


def forecast_county_adm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each county's membership for next year, and backtest on the latest observed year."""
    return forecast.forecast_one_year_ahead(
        StudyDataset(spark, input_dir).membership.known_totals
    )


def ledger_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each ledger entry was applied, was superseded by another entry or matched no district."""
    study = StudyDataset(spark, input_dir)
    ledger_keys = study.ledger.selectExpr(*identity.DISTRICT_KEY).distinct()
    affected_series = lookup_join(
        study.membership.series, ledger_keys, identity.DISTRICT_KEY, "left_semi"
    )
    return ledger.audit_entries(study.ledger, series.unpack(affected_series))


def transfer_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that pupil transfers net to zero for each state and year."""
    return ledger.check_ledger_balance(ledger_audit(spark, input_dir))


def lost_enrollment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the district rows that match no known county, with the reason for each."""
    study = StudyDataset(spark, input_dir)
    districts = materialize(study.districts())
    crosswalk = identity.crosswalk(districts, study.key_rules)
    return counties.find_unmatched_rows(
        identity.backfill_ids(districts), study.key_rules, crosswalk
    )


def ambiguous_district_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find names that map to multiple ids, and the pupils that backfilling overcounts as a result."""
    return identity.find_ambiguous_names(StudyDataset(spark, input_dir).districts())


def district_lineage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each district a stable lineage id across any sequence of name and id changes."""
    return identity.assign_lineage_ids(
        materialize(district_directory(spark, input_dir))
    )


def link_unresolved_districts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose ids for renamed and misspelled districts, and evaluate the matches on the latest years."""
    return linking.propose_ids(
        StudyDataset(spark, input_dir).districts((*linking.COHORT_GRADES, "adm_tot"))
    )


def sheet_layout_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each sheet's layout and flag layout changes within each office."""
    return audits.detect_layout_drift(StudyDataset(spark, input_dir).read("sheet_rows"))


def check_grade_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the district rows whose total is missing or differs from the sum of their grades."""
    return audits.grade_total_problems(
        StudyDataset(spark, input_dir).districts(MEASURES)
    )


def check_grand_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each sheet's reported grand total with its cleaned district rows."""
    return audits.grand_total_checks(StudyDataset(spark, input_dir).read("sheet_rows"))


def enrollment_jumps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the county-years whose growth or decline is an outlier within their state."""
    return audits.detect_growth_outliers(
        StudyDataset(spark, input_dir).membership.totals
    )


def approx_distinct_districts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate distinct counts of district ids and names, per year and cumulatively."""
    return audits.estimate_churn(StudyDataset(spark, input_dir).districts(measures=()))


def membership_breaks(
    spark: SparkSession,
    input_dir: str,
    penalty: float = breaks.BREAK_PENALTY,
    min_years: int = breaks.MIN_SEGMENT_YEARS,
) -> DataFrame:
    """Detect change points in the level or trend of each county's membership, such as those caused by mergers."""
    return breaks.fit_growth_segments(
        StudyDataset(spark, input_dir).membership.known_totals, penalty, min_years
    )


def recover_wide_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover district rows from sheets with extra columns by inferring the layout from their values.

    Overwrites the ``recovered_districts`` table and quarantines rows whose layout could not be inferred.
    """
    study = StudyDataset(spark, input_dir)
    recovered = layouts.recover_wide_rows(study.read("sheet_rows"), study.key_rules)
    return OutputTables(spark, output_dir).publish("recovered_districts", recovered)


def fill_suppressed_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute suppressed grade values so that the grades sum to the reported totals."""
    return suppression.impute_suppressed_grades(
        StudyDataset(spark, input_dir).read("sheet_rows")
    )
