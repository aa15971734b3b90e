"""Data quality checks of enrollment sheets against their reported totals and earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import (
    GRADES,
    IS_DATA_ROW,
    IS_DISTRICT,
    SHEET_KEY,
    SHEET_ROW_KEY,
    TOTAL_ONLY,
    WIDTH_WITH_ID,
    WIDTH_WITHOUT_ID,
    get_labelled_data_rows,
    parse_measures,
)
from rollbook.enrollment.counties import COUNTY_KEY, COUNTY_YEAR_KEY
from rollbook.enrollment.identity import HAS_ID
from rollbook.functions.conditions import first_match
from rollbook.functions.numbers import (
    MAD_TO_SIGMA,
    sum_expressions,
    round_float_noise,
    total,
)
from rollbook.functions.windows import over, adjacent_period_value
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import exact_medians
from rollbook.session import materialize

# A reported total may differ by up to half a pupil before it is flagged.
TOTAL_TOLERANCE = 0.5

# A growth rate is an outlier beyond this robust z-score, in a state-year with enough counties and spread.
JUMP_SCORE_THRESHOLD = 3.5
MIN_JUMP_PEERS = 5
MIN_JUMP_SPREAD = 1e-6

# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error under 1 percent.
SKETCH_BITS = 14


def classify_layout(width: str) -> str:
    """Return a SQL expression that classifies a row's layout by its cell count."""
    return first_match(
        {
            "with_id": f"{width} = {WIDTH_WITH_ID}",
            "without_id": f"{width} = {WIDTH_WITHOUT_ID}",
        },
        default="unknown",
    )


def detect_layout_drift(sheets: DataFrame) -> DataFrame:
    """Compare each sheet's most common row width with that of the same office's previous sheet."""
    widths = project(sheets.filter(IS_DATA_ROW), *SHEET_KEY, width="size(cells)")
    per_width = aggregate(widths.groupBy(*SHEET_KEY, "width"), n="count(*)")
    per_sheet = aggregate(
        per_width.groupBy(*SHEET_KEY),
        n_rows="sum(n)",
        width="max(struct(n, width)).width",
        n_other_width="sum(n) - max(n)",
    )
    office_window = over(["office_id"], "school_year")
    with_previous = project(
        per_sheet,
        "*",
        layout=classify_layout("width"),
        previous_year=f"lag(school_year) {office_window}",
        previous_width=f"lag(width) {office_window}",
    )
    return project(
        with_previous, "*", changed="coalesce(previous_width != width, false)"
    )


def grade_total_problems(districts: DataFrame) -> DataFrame:
    """Return rows whose reported total is missing or differs from the sum of their grades."""
    with_grade_sums = compute_once(
        districts,
        grade_sum=sum_expressions(f"coalesce({grade}, 0)" for grade in GRADES),
        n_missing=sum_expressions(f"int({grade} IS NULL)" for grade in GRADES),
    )
    candidates = project(
        with_grade_sums.filter(
            f"n_missing < {len(GRADES)} AND coalesce(abs(adm_tot - grade_sum) > {TOTAL_TOLERANCE}, true)"
        ),
        *SHEET_ROW_KEY,
        "state_id",
        "district_id",
        "name",
        "adm_tot",
        "grade_sum",
        "n_missing",
        gap=round_float_noise("adm_tot - grade_sum"),
    )
    problem = first_match(
        {"no_total": "gap IS NULL", "hidden_grades": "gap > 0 AND n_missing > 0"},
        "mismatch",
    )
    return project(
        candidates.filter(f"gap IS NULL OR abs(gap) > {TOTAL_TOLERANCE}"),
        "*",
        problem=problem,
    )


def grand_total_checks(sheets: DataFrame) -> DataFrame:
    """Reconcile each sheet's last reported grand total with the sum of its district rows."""
    sheet_totals = aggregate(
        parse_measures(get_labelled_data_rows(sheets), TOTAL_ONLY).groupBy(*SHEET_KEY),
        found=f"count_if({IS_DISTRICT})",
        summed=total("adm_tot", where=IS_DISTRICT),
        printed_total="max_by(adm_tot, IF(contains(name, 'grand total'), row_no, NULL))",
    )
    # Left join so that sheets with only title rows, and therefore no totals, are still reported.
    all_sheets = (
        sheets.selectExpr(*SHEET_KEY)
        .distinct()
        .join(sheet_totals, list(SHEET_KEY), "left")
    )
    return project(
        all_sheets,
        *SHEET_KEY,
        n_districts="coalesce(found, 0)",
        district_sum="coalesce(summed, 0)",
        printed_total="printed_total",
        gap=round_float_noise("printed_total - district_sum"),
        status=first_match(
            {"no_total": "gap IS NULL", "ok": f"abs(gap) <= {TOTAL_TOLERANCE}"},
            "mismatch",
        ),
    )


def detect_growth_outliers(totals: DataFrame) -> DataFrame:
    """Return county-years whose growth is an outlier within their state and year, by MAD-based robust z-score."""
    peer_key = ["state_id", "school_year"]
    with_previous = project(
        totals,
        *COUNTY_YEAR_KEY,
        "adm",
        previous_adm=adjacent_period_value("adm", COUNTY_KEY, "school_year", -1),
    )
    growth = materialize(
        project(
            with_previous.filter("previous_adm > 0.5"),
            "*",
            growth="try_divide(adm, previous_adm) - 1",
        )
    )
    medians = exact_medians(growth, peer_key, "growth", "centre").filter(
        f"n_values >= {MIN_JUMP_PEERS}"
    )
    deviations = project(
        lookup_join(growth, materialize(medians.drop("n_values")), peer_key),
        "*",
        excess="growth - centre",
    )
    median_abs_deviations = exact_medians(
        deviations, peer_key, "abs(excess)", "spread"
    ).filter(f"spread >= {MIN_JUMP_SPREAD}")
    scored = project(
        lookup_join(deviations, median_abs_deviations, peer_key),
        *COUNTY_YEAR_KEY,
        "adm",
        "previous_adm",
        score=f"try_divide(excess, {MAD_TO_SIGMA} * spread)",
    )
    return scored.filter(f"abs(score) > {JUMP_SCORE_THRESHOLD}")


def estimate_churn(districts: DataFrame) -> DataFrame:
    """Estimate distinct id and name counts, per school year and cumulatively.

    A single pass builds two HyperLogLog sketches per year; the cumulative counts come from their unions.
    """
    sketches = aggregate(
        districts.groupBy("school_year"),
        n_rows="count(*)",
        ids=f"hll_sketch_agg(IF({HAS_ID}, xxhash64(state_id, district_id), NULL), {SKETCH_BITS})",
        names=f"hll_sketch_agg(xxhash64(state_id, name), {SKETCH_BITS})",
    )
    collected_sketches = aggregate(
        sketches, years="sort_array(collect_list(struct(*)))"
    )
    years = collected_sketches.selectExpr(
        "years", "posexplode(years) AS (n_earlier, year)"
    )
    cumulative_template = "hll_sketch_estimate(aggregate(slice(years.{0}, 1, n_earlier), year.{0}, (a, b) -> hll_union(a, b)))"
    return project(
        years,
        "year.school_year",
        "year.n_rows",
        ids_in_year="hll_sketch_estimate(year.ids)",
        names_in_year="hll_sketch_estimate(year.names)",
        ids_to_date=cumulative_template.format("ids"),
        names_to_date=cumulative_template.format("names"),
    )
