"""Diagnostics for the yearly regressions.

Each function fits the panel and, when it needs row-level values, joins the fits back to the rows. This avoids
collecting an entire group in one place, at the cost of reading ``panel`` twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import sum_expressions
from rollbook.functions.text import comma_separated, quote
from rollbook.models.capacity import IS_VALID_FIT, MODEL, get_valid_fits
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join
from rollbook.reports.panel import RATIO_COLUMNS, REPORT_ROW_KEY, STATE_YEAR_KEY

PREDICTOR_INDICES = range(len(MODEL.predictors))
SENSITIVITY_COLUMNS = tuple(
    f"pull_{term_index}" for term_index in range(len(MODEL.terms))
)
ESTIMATES = ("intercept", *(f"slopes[{j}]" for j in PREDICTOR_INDICES))

# Above this leverage a row determines its own fitted value, and Cook's distance is undefined.
MAX_LEVERAGE = 0.999999
MIN_COOKS_DISTANCE = 1e-10

# Half a unit in the last published digit: amounts are in whole dollars, ratios in hundredths of a percent.
MAX_ROUNDING_ERROR = {
    name: 0.00005 if name in RATIO_COLUMNS else 0.5 for name in MODEL.variables
}


def with_sensitivities(panel: DataFrame, fits: DataFrame) -> DataFrame:
    """Join the complete rows to their fits and add ``residual`` and the ``SENSITIVITY_COLUMNS``.

    A row's sensitivity for a term is the change in that term's estimate per unit increase in the row's revenue.
    """
    slope_sensitivities = dict(
        zip(SENSITIVITY_COLUMNS[1:], MODEL.inverse_times(MODEL.deviations))
    )
    joined_df = project(
        lookup_join(panel.filter(MODEL.is_complete), fits, STATE_YEAR_KEY),
        "*",
        residual=MODEL.residual,
        **slope_sensitivities,
    )
    return project(
        joined_df,
        "*",
        pull_0=f"1 / n - {sum_expressions(f'means[{j}] * {SENSITIVITY_COLUMNS[j + 1]}' for j in PREDICTOR_INDICES)}",
    )


def influence(panel: DataFrame) -> DataFrame:
    """Compute the leverage and Cook's distance of every row in a valid fit."""
    influence_df = project(
        with_sensitivities(panel, get_valid_fits(panel)),
        *REPORT_ROW_KEY,
        *STATE_YEAR_KEY,
        "county",
        "n",
        fitted=MODEL.fitted,
        leverage=sum_expressions(
            [
                "1 / n",
                *(
                    f"{MODEL.deviations[j]} * {SENSITIVITY_COLUMNS[j + 1]}"
                    for j in PREDICTOR_INDICES
                ),
            ]
        ),
        distance="try_divide(residual * residual * leverage * df, n_terms * rss * (1 - leverage) * (1 - leverage))",
    )
    return project(
        influence_df,
        "*",
        cooks_distance=f"IF(leverage > {MAX_LEVERAGE}, NULL, IF(distance < {MIN_COOKS_DISTANCE}, 0, distance))",
        influential="coalesce(cooks_distance > 4 / n, true)",
    ).drop("n", "distance")


def collinearity(panel: DataFrame) -> DataFrame:
    """Compute each predictor's variance inflation factor and correlations, using only the moments."""
    fits = MODEL.solve(
        project(MODEL.moments(panel, STATE_YEAR_KEY), "*", sums="products")
    ).filter(IS_VALID_FIT)
    terms = fits.selectExpr(
        "*",
        f"posexplode(array({comma_separated(map(quote, MODEL.predictors))})) AS (j, term)",
    )
    correlations = project(
        terms,
        "*",
        corr="transform(sums[j], (v, i) -> IF(i = j, 0, v / sqrt(sums[i][i] * sums[j][j])))",
    )
    return project(
        correlations,
        *STATE_YEAR_KEY,
        "term",
        vif=f"greatest({MODEL.inverse('j', 'j')} * sums[j][j], 1)",
        max_abs_corr=f"greatest({comma_separated(f'abs(corr[{i}])' for i in PREDICTOR_INDICES)})",
        corr_with_revenue="element_at(corr, -1)",
    )


def rounding_bounds(panel: DataFrame) -> DataFrame:
    """Compute the first-order worst-case error in each estimate caused by rounding of the published inputs.

    An estimate's derivative with respect to a row's revenue is that row's sensitivity. Its derivative with respect
    to the row's predictor j is the residual times entry j of the term's row in the inverse of X'X, minus the
    sensitivity times slope j.
    """
    intercept_row = [
        f"-{entry}"
        for entry in MODEL.inverse_times([f"means[{j}]" for j in PREDICTOR_INDICES])
    ]
    fits = project(
        get_valid_fits(panel),
        "*",
        lines=f"concat(array({comma_separated(intercept_row)}), inverse)",
    )
    per_term_df = with_sensitivities(panel, fits).selectExpr(
        "*",
        f"posexplode(array({comma_separated(SENSITIVITY_COLUMNS)})) AS (term_order, pull)",
    )
    shift_expr = sum_expressions(
        [f"{MAX_ROUNDING_ERROR[MODEL.response]} * abs(pull)"]
        + [
            f"{MAX_ROUNDING_ERROR[name]} * abs(residual * lines[term_order * {len(PREDICTOR_INDICES)} + {j}] - pull * slopes[{j}])"
            for j, name in enumerate(MODEL.predictors)
        ]
    )
    bounds = aggregate(
        per_term_df.groupBy(*STATE_YEAR_KEY, "term_order"),
        estimate="max(IF(term_order = 0, intercept, slopes[term_order - 1]))",
        max_shift=f"sum({shift_expr})",
    )
    return bounds.selectExpr(
        *STATE_YEAR_KEY,
        f"array({comma_separated(map(quote, MODEL.terms))})[term_order] AS term",
        "estimate",
        "max_shift",
        "abs(estimate) > max_shift AS sign_safe",
    )


def backtest(panel: DataFrame) -> DataFrame:
    """Compute error metrics for predicting each year's revenue with the previous year's valid fit."""
    lagged_fits = assign(get_valid_fits(panel), fy="fy + 1")
    errors = project(
        lookup_join(panel.filter(MODEL.is_complete), lagged_fits, STATE_YEAR_KEY),
        *STATE_YEAR_KEY,
        error=MODEL.residual,
    )
    return aggregate(
        errors.groupBy(*STATE_YEAR_KEY),
        n="count(*)",
        mean_error="avg(error)",
        mae="avg(abs(error))",
        rmse="sqrt(avg(error * error))",
    )
