"""Profile the published panel: coverage, distributions and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollbook.functions.conditions import all_present
from rollbook.functions.text import comma_separated
from rollbook.operators.columns import (
    aggregate,
    describe,
    period_label,
    pivot_periods,
    project,
)
from rollbook.operators.joins import lookup_join, with_single_row
from rollbook.operators.ordering import descending_ranks
from rollbook.reports.panel import MEASURES, STATE_YEAR_KEY
from rollbook.session import materialize

# Default fiscal years for comparison tables.
DEFAULT_YEARS = (2017, 2022, 2026)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def compute_variable_stats(panel: DataFrame) -> DataFrame:
    """Compute the counts, min, max and unweighted mean of every variable per state and year."""
    return describe(
        panel,
        STATE_YEAR_KEY,
        MEASURES,
        n_values="count({0})",
        n_missing="count(*) - count({0})",
        min_value="min({0})",
        max_value="max({0})",
        mean_value="try_divide(sum({0}), count({0}))",
    )


def compute_variable_percentiles(
    panel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles using one mergeable sketch per variable and fiscal year."""
    fractions = comma_separated(f"{percentile / 100}D" for percentile in percentiles)
    stats = describe(
        panel,
        ["fy"],
        MEASURES,
        n_values="count({0})",
        value=f"percentile_approx({{0}}, array({fractions}), {PERCENTILE_ACCURACY})",
    )
    labelled = project(
        stats.filter("n_values > 0"),
        "*",
        percentile=f"array({comma_separated(percentiles)})",
    )
    exploded = labelled.selectExpr(
        "fy", "variable", "n_values", "inline(arrays_zip(percentile, value))"
    )
    return exploded.selectExpr("fy", "variable", "percentile", "n_values", "value")


def get_year_range(df: DataFrame) -> DataFrame:
    """Return a single row whose ``years`` array runs from the earliest to the latest fiscal year in ``df``."""
    return aggregate(df, years="sequence(min(fy), max(fy))")


def compute_coverage(
    panel: DataFrame, required_columns: Sequence[str], min_complete: int
) -> DataFrame:
    """Count rows for every state and year in the panel's year range, including those with no data.

    ``enough_rows`` is true when at least ``min_complete`` rows have values in all ``required_columns``.
    """
    counts = materialize(
        aggregate(
            panel.groupBy(*STATE_YEAR_KEY),
            n_rows="count(*)",
            n_counties="count(DISTINCT lower(county))",
            n_complete=f"count_if({all_present(required_columns)})",
        )
    )
    states = with_single_row(
        counts.select("state_id").distinct(), get_year_range(counts), ["years"]
    )
    state_years = project(states, "state_id", fy="explode(years)")
    coverage = state_years.join(counts, list(STATE_YEAR_KEY), "left").fillna(0)
    return project(coverage, "*", enough_rows=f"n_complete >= {min_complete}")


def rank_counties_by_index(
    counties: DataFrame, years: Sequence[int] = DEFAULT_YEARS
) -> DataFrame:
    """Pivot each county's index over ``years``, and rank it within its state in the first and last of them."""
    pivoted = materialize(
        pivot_periods(counties, ["state_id", "county"], "fc_index", years)
    )
    endpoints = {
        "first_rank": period_label(years[0]),
        "last_rank": period_label(years[-1]),
    }
    endpoint_values = pivoted.selectExpr(
        "state_id",
        "county",
        f"posexplode(array({comma_separated(endpoints.values())})) AS (end_no, value)",
    )
    ranks = descending_ranks(
        endpoint_values, ["state_id", "end_no"], "value", identity="county"
    )

    ranked = pivoted
    for endpoint_no, (rank_column, year_column) in enumerate(endpoints.items()):
        year_ranks = project(
            ranks.filter(f"end_no = {endpoint_no}"),
            "state_id",
            **{year_column: "value", rank_column: "rank"},
        )
        ranked = lookup_join(ranked, year_ranks, ["state_id", year_column], "left")
    return project(
        ranked, *pivoted.columns, *endpoints, places_gained="first_rank - last_rank"
    )
