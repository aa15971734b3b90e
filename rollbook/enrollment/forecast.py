"""Forecast each county's membership one year ahead.

The model assumes a constant growth rate per county, but any single year may be misreported, double-counted or
incomplete. It therefore uses the median historical rate, and uses the latest year as the baseline only if it is
consistent with the preceding years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.counties import COUNTY_KEY, COUNTY_YEAR_KEY
from rollbook.functions.numbers import finite
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import with_single_row
from rollbook.session import materialize

# Number of years (including the latest) used to validate the latest year, and the relative deviation allowed.
RECENT_YEARS = 3
MAX_TRUSTED_DEVIATION = 0.03


def _sorted_array_median(sorted_array: str) -> str:
    """Return a SQL expression for the median of a sorted array, which is null for an empty array."""
    return f"((get({sorted_array}, (size({sorted_array}) - 1) div 2) + get({sorted_array}, size({sorted_array}) div 2)) / 2)"


def forecast_one_year_ahead(totals: DataFrame) -> DataFrame:
    """Forecast the latest school year, as a backtest, and the following year.

    Each forecast uses only that county's earlier years, which are collected into one small array.
    """
    histories = materialize(
        aggregate(
            totals.groupBy(*COUNTY_KEY),
            history="sort_array(collect_list(struct(school_year AS year, adm)), false)",
        )
    )
    latest_year = aggregate(histories, latest="max(history[0].year)")
    targets = project(
        with_single_row(histories, latest_year, ["latest"]),
        "*",
        school_year="explode(array(latest, latest + 1))",
    )
    forecast_inputs = compute_once(
        targets,
        previous_adm="try_element_at(map_from_entries(history), school_year - 1)",
        actual_adm="try_element_at(map_from_entries(history), school_year)",
        past="filter(history, seen -> seen.year < school_year AND seen.adm > 0)",
    ).filter("previous_adm IS NOT NULL")

    growth_rate_lambda = (
        "(later, earlier) -> ln(later.adm / earlier.adm) / (later.year - earlier.year)"
    )
    rates = compute_once(
        forecast_inputs,
        rates=f"sort_array(array_compact(zip_with(past, slice(past, 2, size(past)), {growth_rate_lambda})))",
    )
    projection_lambda = f"seen -> seen.adm * exp(coalesce({_sorted_array_median('rates')}, 0) * (school_year - seen.year))"
    projected = compute_once(
        rates,
        projections=f"transform(slice(past, 1, {RECENT_YEARS}), {projection_lambda})",
    )
    candidates = project(
        projected,
        "*",
        from_latest="get(projections, 0)",
        ordered="sort_array(projections)",
        typical=_sorted_array_median("ordered"),
    )
    forecast_expr = f"IF(abs(from_latest - typical) <= {MAX_TRUSTED_DEVIATION} * typical, from_latest, typical)"
    return project(
        candidates,
        *COUNTY_YEAR_KEY,
        "previous_adm",
        "actual_adm",
        forecast_adm=f"coalesce({finite(forecast_expr)}, 0)",
    )
