"""Impute suppressed grade values, shown as markers such as ``*`` or ``<10``, from a sheet's reported totals.

Suppressed values must sum to the remainder of the district total in each row, and of the sheet's grand total in each
column. Iterative proportional fitting (Deming and Stephan, 1940) starts from the sheet's grade distribution and
alternately scales rows and columns, within the bounds given by the markers. Row scaling is local to each row, so only
one factor per sheet and grade is carried between iterations, and no sheet is ever collected. When totals conflict,
the district total takes precedence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from rollbook.enrollment.cleaning import (
    GRADES,
    IS_DISTRICT,
    MEASURES,
    SHEET_KEY,
    SHEET_ROW_KEY,
    get_labelled_data_rows,
    parse_measures,
)
from rollbook.enrollment.layouts import SUM_TOLERANCE
from rollbook.functions.numbers import INFINITY, to_number
from rollbook.functions.text import comma_separated, quote, trim_cell
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.least_squares import vector
from rollbook.session import materialize, materialize_to_parquet

# A sheet has converged when no grade sum changes by more than this many pupils in one iteration.
CONVERGENCE_TOLERANCE = 0.01

GRADE_INDICES = range(len(GRADES))
IS_GRAND_TOTAL = "contains(name, 'grand total')"

# Column factors only affect rows that have several suppressed values or no total.
IS_ADJUSTABLE = "(n_hidden > 1 OR remainder IS NULL)"


def impute_suppressed_grades(
    sheets: DataFrame, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Return one row per district grade cell that contains non-numeric text, with its ``estimate``.

    An empty cell means the district does not teach that grade. ``meets_total`` indicates whether the imputed row sums to
    its total, which a bound or a data error can prevent; it is null without a total. ``determined`` flags cells that
    can be derived from the total alone, making their suppression ineffective.
    """
    rows = materialize(
        _parse_grade_cells(
            get_labelled_data_rows(sheets).filter(f"{IS_DISTRICT} OR {IS_GRAND_TOTAL}")
        )
    )
    marginals = materialize(_compute_marginals(rows))
    seeds = "zip_with(caps, mix, (cap, share) -> IF(cap IS NULL, 0, share * greatest(printed, 1)))"
    suppressed_rows = lookup_join(
        rows.filter("is_district AND n_hidden > 0"),
        marginals.drop("targets"),
        SHEET_KEY,
    )
    suppressed_rows = materialize(
        project(suppressed_rows, "* EXCEPT (figures, mix)", seeds=seeds)
    )

    factors = _fit_column_factors(suppressed_rows, marginals, tolerance)
    imputed = _with_estimates(lookup_join(suppressed_rows, factors, SHEET_KEY, "left"))
    cells = project(
        imputed,
        *SHEET_ROW_KEY,
        "state_id",
        "name",
        "marks",
        "estimates",
        meets_total=f"abs({_array_sum('estimates')} - remainder) <= {SUM_TOLERANCE}",
        determined=f"NOT {IS_ADJUSTABLE}",
    ).selectExpr(
        "*",
        f"posexplode(array({comma_separated(map(quote, GRADES))})) AS (place, variable)",
    )
    return project(
        cells.filter("marks[place] IS NOT NULL"),
        *SHEET_ROW_KEY,
        "variable",
        "state_id",
        "name",
        mark="marks[place]",
        estimate="estimates[place]",
        meets_total="meets_total",
        determined="determined AND meets_total",
    )


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (a, b) -> a + coalesce(b, 0))"


def _parse_grade_cells(labelled_rows: DataFrame) -> DataFrame:
    """Parse grade cells into reported values (``figures``), suppression markers (``marks``) and upper bounds (``caps``)."""
    parsed = project(parse_measures(labelled_rows), "*", figures=vector(GRADES))
    grade_cells = f"slice(cells, {-len(MEASURES)}, {len(GRADES)})"
    markers = f"zip_with({grade_cells}, figures, (cell, figure) -> IF(figure IS NULL, {trim_cell('cell')}, NULL))"
    upper_bound = f"IF(startswith(mark, '<'), {to_number('substring(mark, 2)')}, NULL)"
    return project(
        compute_once(parsed, marks=markers, printed=_array_sum("figures")),
        *SHEET_ROW_KEY,
        "state_id",
        "name",
        "figures",
        "marks",
        "printed",
        is_district=IS_DISTRICT,
        n_hidden="size(array_compact(marks))",
        caps=f"transform(marks, mark -> IF(mark IS NULL, NULL, greatest(coalesce({upper_bound}, {INFINITY}), 0)))",
        remainder="adm_tot - printed",
    )


def _compute_marginals(rows: DataFrame) -> DataFrame:
    """Compute each sheet's grade distribution (``mix``) and column ``targets`` (first grand total minus reported values)."""
    sums = aggregate(
        rows.groupBy(*SHEET_KEY),
        known=vector(
            [
                f"coalesce(sum(IF(is_district, figures[{j}], NULL)), 0)"
                for j in GRADE_INDICES
            ]
        ),
        grand="min(IF(is_district, NULL, struct(row_no, figures))).figures",
    )
    return project(
        compute_once(sums, weights="transform(known, pupils -> greatest(pupils, 1))"),
        *SHEET_KEY,
        mix=f"transform(weights, weight -> weight / {_array_sum('weights')})",
        targets="zip_with(grand, known, (whole, part) -> whole - part)",
    )


def _with_estimates(rows: DataFrame) -> DataFrame:
    """Scale each row to its ``remainder``, clipping cells at their caps and redistributing the excess to the others."""
    levels = "transform(seeds, (seed, j) -> seed * coalesce(factors[j], 1))"
    capped_sum = _array_sum(
        "zip_with(levels, caps, (level, cap) -> IF(level * scale >= cap, cap, 0))"
    )
    uncapped_sum = _array_sum(
        "zip_with(levels, caps, (level, cap) -> IF(level * scale >= cap, 0, level))"
    )
    next_scale = (
        f"greatest(scale, try_divide(remainder - {capped_sum}, {uncapped_sum}))"
    )
    final_scale = f"aggregate(sequence(1, n_hidden), 0D, (scale, n) -> {next_scale})"
    scaled = compute_once(
        compute_once(rows, levels=levels),
        row_scale=f"IF(remainder IS NULL, 1, {final_scale})",
    )
    return compute_once(
        scaled,
        estimates="zip_with(levels, caps, (level, cap) -> least(level * row_scale, cap))",
    )


def _fit_column_factors(
    suppressed_rows: DataFrame, marginals: DataFrame, tolerance: float
) -> DataFrame:
    """Fit column ``factors`` for sheets with a grand total and adjustable rows, iterating each until it converges."""
    adjustable_sheets = (
        suppressed_rows.filter(IS_ADJUSTABLE).select(*SHEET_KEY).distinct()
    )
    sheets_to_fit = marginals.filter("targets IS NOT NULL").join(
        adjustable_sheets, list(SHEET_KEY), "left_semi"
    )
    initial_factors, initial_sums = (
        f"array_repeat({value}, {len(GRADES)})" for value in ("1D", INFINITY)
    )
    active = materialize(
        project(
            sheets_to_fit,
            *SHEET_KEY,
            "targets",
            factors=initial_factors,
            sums=initial_sums,
        )
    )
    converged = [active.limit(0)]

    # Clamp steps and factors so that inconsistent totals cannot drive a factor to zero or infinity.
    step = "greatest(least(coalesce(try_divide(targets[j], sums[j]), 1), 1e3), 1e-3)"
    next_factors = f"transform(factors, (factor, j) -> greatest(least(factor * {step}, 1e100), 1e-100))"
    while not active.isEmpty():
        fitted = _with_estimates(
            lookup_join(
                suppressed_rows, active.select(*SHEET_KEY, "factors"), SHEET_KEY
            )
        )
        sums = aggregate(
            fitted.groupBy(*SHEET_KEY),
            sums=vector([f"sum(estimates[{j}])" for j in GRADE_INDICES]),
        )
        compared = active.withColumnRenamed("sums", "before").join(
            sums, list(SHEET_KEY)
        )
        exceeds_tolerance = f"array_max(zip_with(sums, before, (a, b) -> nanvl(abs(a - b), 0))) > {float(tolerance)}D"
        state = materialize_to_parquet(
            project(
                compared,
                *SHEET_KEY,
                "targets",
                factors=next_factors,
                sums="sums",
                moved=exceeds_tolerance,
            )
        )
        active = state.filter("moved").drop("moved")
        converged.append(state.filter("NOT moved").drop("moved"))
    return reduce(DataFrame.unionByName, converged).select(*SHEET_KEY, "factors")
