"""Estimate the five slopes on each state's full panel, with county and year fixed effects.

Demeaning by county removes the county effects exactly, even on an unbalanced panel (Frisch and Waugh, 1933;
Lovell, 1963). There are few years, so they are kept as dummy variables. The problem reduces to one small
cross-product matrix per state, regardless of the number of counties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.text import quote
from rollbook.functions.windows import over
from rollbook.models.capacity import MODEL
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.least_squares import sweep, vector
from rollbook.session import materialize

MIN_ROWS = 50

# Drop a predictor if the fixed effects and earlier predictors leave less than this fraction of its variance.
ABSORBED_TOLERANCE = 1e-8

# A year dummy is collinear if the other effects leave less than this fraction of its sum of squares.
REDUNDANT_YEAR_TOLERANCE = 1e-10


def within_slopes(counties: DataFrame) -> DataFrame:
    """Return a within estimate per predictor for each state with at least ``MIN_ROWS`` complete rows.

    ``counties`` must have one row per county and year.
    """
    complete_df = materialize(
        counties.filter(MODEL.is_complete).selectExpr(
            "state_id", "county", "fy", *MODEL.variables
        )
    )
    years = aggregate(complete_df, years="sort_array(collect_set(fy))").first().years
    year_dummies = [f"double(fy = {year})" for year in years[1:]]

    def variance_threshold(name: str) -> str:
        return f"IF(min({name}) < max({name}), {ABSORBED_TOLERANCE} * count(*) * var_pop({name}), double('Infinity'))"

    state_stats = aggregate(
        complete_df.groupBy("state_id"),
        n="count(*)",
        floors=vector([variance_threshold(name) for name in MODEL.predictors]),
    )
    cross_products = _within_county_products(
        complete_df, [*year_dummies, *MODEL.variables]
    )
    n_dummies = len(year_dummies)
    pivot_threshold = f"IF(k < {n_dummies}, {REDUNDANT_YEAR_TOLERANCE} * products[k][k], floors[k - {n_dummies}])"
    swept_df = compute_once(
        cross_products.join(state_stats.filter(f"n >= {MIN_ROWS}"), "state_id"),
        swept=sweep("products", pivot_threshold, "n"),
    )

    terms = swept_df.selectExpr(
        "*",
        f"posexplode({vector([quote(name) for name in MODEL.predictors])}) AS (j, term)",
    )
    matrix_row = f"swept[{n_dummies} + j]"
    return project(
        terms,
        "state_id",
        "term",
        "n",
        estimate=f"IF({matrix_row}[{n_dummies} + j] < 0, element_at({matrix_row}, -1), NULL)",
    )


def _within_county_products(df: DataFrame, variables: list[str]) -> DataFrame:
    """Compute each state's cross-product matrix of ``variables`` after demeaning them by county."""
    county_window = over(["state_id", "county"])
    names = [f"v{index}" for index in range(len(variables))]
    demeaned_df = project(
        df,
        "state_id",
        **{
            name: f"{value} - avg({value}) {county_window}"
            for name, value in zip(names, variables)
        },
    )
    # Sum one matrix row per group to keep the aggregation narrow for any number of years.
    exploded_df = demeaned_df.selectExpr(
        "*", f"posexplode({vector(names)}) AS (place, factor)"
    )
    matrix_rows = aggregate(
        exploded_df.groupBy("state_id", "place"),
        line=vector([f"sum(factor * {name})" for name in names]),
    )
    return aggregate(
        matrix_rows.groupBy("state_id"),
        products="sort_array(collect_list(struct(place, line))).line",
    )
