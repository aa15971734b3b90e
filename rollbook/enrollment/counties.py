"""Aggregate district membership by county and compute rolling averages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import MEASURES, SHEET_ROW_KEY
from rollbook.enrollment.identity import DISTRICT_KEY, LACKS_ID
from rollbook.enrollment.ledger import apply_ledger_to_series
from rollbook.enrollment.rules import get_host_counties, get_host_rules
from rollbook.enrollment.series import unpack
from rollbook.functions.numbers import total
from rollbook.functions.text import parent_key
from rollbook.functions.windows import over, rolling_mean, trailing_frame
from rollbook.operators.columns import aggregate, project, unpivot
from rollbook.operators.joins import lookup_join

COUNTY_KEY = ("state_id", "county_id")
COUNTY_YEAR_KEY = (*COUNTY_KEY, "school_year")

# A fiscal year's published membership is the mean over a three-school-year window ending two years earlier.
WINDOW_ROWS = 3
YEAR_SHIFT = 2


def with_county(districts: DataFrame, key_rules: DataFrame) -> DataFrame:
    """Add each district's assigned ``county_id`` and a ``moved`` flag for districts reassigned by a rule."""
    return _resolve_county(
        lookup_join(districts, get_host_counties(key_rules), DISTRICT_KEY, "left")
    )


def _resolve_county(districts_with_host: DataFrame) -> DataFrame:
    default_county = parent_key("district_id")
    return project(
        districts_with_host,
        "*",
        county_id=f"coalesce(host_county_id, {default_county})",
        moved=f"county_id != {default_county}",
    )


def compute_county_totals(
    series: DataFrame, key_rules: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Compute adjusted membership ``adm`` per county and school year, with its five components and row counts."""
    adjusted = _resolve_county(
        apply_ledger_to_series(series, ledger_entries, get_host_rules(key_rules))
    )
    return aggregate(
        adjusted.groupBy(*COUNTY_YEAR_KEY),
        reported=total("adm_tot", where="NOT moved AND NOT backfilled"),
        backfilled=total("adm_tot", where="NOT moved AND backfilled"),
        reassigned=total("adm_tot", where="moved"),
        transferred=total("transfer_delta", where="adm_tot IS NOT NULL"),
        added=total("adjustment_delta", where="adm_tot IS NOT NULL"),
        adm=total("adm_adjusted"),
        n_rows="count(*)",
        n_missing="count_if(adm_tot IS NULL)",
    )


def filter_known_counties(county_years: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keep county-years whose county is in the crosswalk. County aliases do not produce duplicate rows."""
    return county_years.join(
        crosswalk.selectExpr(*COUNTY_KEY).distinct(), list(COUNTY_KEY), "left_semi"
    )


def fiscal_year(year_shift: int = YEAR_SHIFT) -> str:
    """Return a SQL expression that maps ``school_year`` to the fiscal year that uses it."""
    return f"school_year + {int(year_shift)}"


def compute_rolling_averages(
    totals: DataFrame, window_rows: int = WINDOW_ROWS, year_shift: int = YEAR_SHIFT
) -> DataFrame:
    """Return each county-year's ``adm``, row-based rolling mean ``adm_calculated``, and fiscal year."""
    return project(
        totals,
        *COUNTY_YEAR_KEY,
        "adm",
        adm_calculated=rolling_mean("adm", COUNTY_KEY, "school_year", window_rows),
        fy=fiscal_year(year_shift),
    )


def compute_calendar_averages(
    totals: DataFrame, window_years: int = WINDOW_ROWS, year_shift: int = YEAR_SHIFT
) -> DataFrame:
    """Compute the rolling mean over calendar years, filling missing years by linear interpolation."""
    county_window = over(COUNTY_KEY, "school_year")
    intervals = project(
        totals,
        *COUNTY_YEAR_KEY,
        "adm",
        years=f"coalesce(lead(school_year) {county_window} - school_year, 1)",
        rise=f"lead(adm) {county_window} - adm",
    )
    interpolated = project(
        project(intervals, "*", step="explode(sequence(0, years - 1))"),
        *COUNTY_KEY,
        school_year="school_year + step",
        observed="step = 0",
        adm="IF(step = 0, adm, adm + rise * step / years)",
    )
    return project(
        interpolated,
        *COUNTY_YEAR_KEY,
        fy=fiscal_year(year_shift),
        observed="observed",
        adm="adm",
        n_observed=f"int(count_if(observed) {over(COUNTY_KEY, 'school_year', trailing_frame(window_years))})",
        adm_calendar=rolling_mean("adm", COUNTY_KEY, "school_year", window_years),
    )


def compute_grade_averages(
    series: DataFrame, key_rules: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Compute each measure's yearly sum and rolling mean. The ledger has no grade detail, so it is not applied."""
    districts = unpack(with_county(series, key_rules))
    county_totals = aggregate(
        districts.groupBy(*COUNTY_YEAR_KEY),
        **{measure: total(measure) for measure in MEASURES},
    )
    struct_template = f"struct({{0}} AS adm, {rolling_mean('{0}', COUNTY_KEY, 'school_year', WINDOW_ROWS)} AS adm_calculated)"
    wide = project(
        filter_known_counties(county_totals, crosswalk),
        *COUNTY_YEAR_KEY,
        **{measure: struct_template.format(measure) for measure in MEASURES},
    )
    return project(
        unpivot(wide, COUNTY_YEAR_KEY, MEASURES),
        *COUNTY_YEAR_KEY,
        "variable",
        "value.*",
        fy=fiscal_year(),
    )


def find_unmatched_rows(
    backfilled: DataFrame, key_rules: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return district rows that match no county in the crosswalk, with the reason."""
    unmatched = lookup_join(
        with_county(backfilled, key_rules),
        crosswalk.selectExpr(*COUNTY_KEY).distinct(),
        COUNTY_KEY,
        "left_anti",
    )
    return project(
        unmatched,
        *SHEET_ROW_KEY,
        "district_id",
        "state_id",
        "name",
        "county_id",
        "adm_tot",
        reason=f"IF({LACKS_ID}, 'no_id', 'unknown_county')",
    )
