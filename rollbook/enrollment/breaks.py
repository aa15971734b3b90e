"""Detect structural breaks in county membership: lasting level or trend shifts that distort multi-year averages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.enrollment.counties import COUNTY_KEY
from rollbook.operators.columns import project
from rollbook.operators.segmentation import fit_linear_segments

# Each additional segment must reduce the log-scale sum of squared residuals by more than this.
BREAK_PENALTY = 0.02
MIN_SEGMENT_YEARS = 3

# Totals at or below this threshold indicate missing data rather than zero enrollment.
MIN_ADM = 0.501


def fit_growth_segments(
    totals: DataFrame,
    penalty: float = BREAK_PENALTY,
    min_years: int = MIN_SEGMENT_YEARS,
) -> DataFrame:
    """Split each county's time series into optimal constant-growth segments, with fitted start and end values.

    The fit is log-linear, so the same penalty works for counties of any size.
    """
    valid_totals = totals.filter(f"adm > {MIN_ADM}")
    return project(
        fit_linear_segments(
            valid_totals, COUNTY_KEY, "school_year", "ln(adm)", penalty, min_years
        ),
        *COUNTY_KEY,
        "segment",
        first_year="first_x",
        last_year="last_x",
        n_years="n_rows",
        start_adm="exp(first_y)",
        end_adm="exp(last_y)",
    )
