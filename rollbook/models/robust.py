"""Huber regression per state and year, using iteratively reweighted least squares (IRLS; Huber, 1973).

Nearly all groups are small enough to run every iteration in one task after a single shuffle. Larger groups
run the same steps as distributed aggregations over their own rows only.

Both paths stop on the duality gap. The weighted residuals of a step are orthogonal to the predictors, so once
scaled to within the Huber threshold they are dual feasible, and their dual objective is a lower bound on the
minimum loss.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from rollbook.functions.numbers import MAD_TO_SIGMA, sum_expressions
from rollbook.models.capacity import MODEL, get_valid_fits
from rollbook.operators.blocks import BLOCK_ROWS, map_blocks
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.least_squares import prediction, vector
from rollbook.operators.ordering import exact_medians
from rollbook.reports.panel import STATE_YEAR_KEY
from rollbook.session import materialize

MIN_ROWS = 20
MIN_SCALE = 1e-6

# The loss switches from quadratic to linear at this multiple of the scale, giving 95% efficiency on normal errors.
TUNING = 1.345

# A fit has converged once its loss is provably within this relative tolerance of the minimum.
TOLERANCE = 1e-5
MAX_STEPS = 20_000


def huber_fits(panel: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return the Huber scale, loss and coefficients for each valid fit with at least ``MIN_ROWS`` rows.

    The scale is estimated from the median absolute least squares residual and held fixed. A fit that has not
    converged after ``MAX_STEPS`` keeps its latest coefficients and has a null loss. ``panel`` is read more than once.
    """
    rows = panel.filter(MODEL.is_complete).selectExpr(*STATE_YEAR_KEY, *MODEL.variables)
    initial_fits = (
        get_valid_fits(rows)
        .filter(f"n >= {MIN_ROWS}")
        .selectExpr(*STATE_YEAR_KEY, "n", "means", "intercept", "slopes")
    )
    initial_fits = materialize(initial_fits)
    small_groups = initial_fits.filter(f"n <= {block_rows}")
    large_groups = initial_fits.filter(f"n > {block_rows}")
    fits = _fit_local(rows, small_groups)
    return (
        fits
        if large_groups.isEmpty()
        else fits.unionByName(_fit_distributed(rows, large_groups))
    )


def _huber_loss(residuals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    abs_residuals = np.abs(residuals)
    clipped = np.minimum(abs_residuals, thresholds)
    return (clipped * (abs_residuals - clipped / 2)).sum(axis=(1, 2))


def _loss_lower_bound(
    residuals: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    dual_vars = weights * residuals
    dual_vars *= thresholds / np.maximum(
        np.abs(dual_vars).max(axis=1, keepdims=True), thresholds
    )
    return (dual_vars * (residuals - dual_vars / 2)).sum(axis=(1, 2))


def _fit_blocks(blocks: np.ndarray) -> np.ndarray:
    """Run IRLS on each block and return its scale, loss and coefficient updates.

    Each input row holds a constant 1, the centred predictors and the initial residual.
    """
    q_factors, r_factors = np.linalg.qr(blocks[:, :, :-1])
    residuals = blocks[:, :, -1:].copy()
    scales = MAD_TO_SIGMA * np.median(np.abs(residuals), axis=(1, 2))
    thresholds = TUNING * scales[:, None, None]
    losses = np.full(len(blocks), np.nan)
    updates = np.zeros((len(blocks), q_factors.shape[2], 1))
    active = np.flatnonzero(scales >= MIN_SCALE)
    for _ in range(MAX_STEPS):
        if not len(active):
            break
        basis = q_factors[active]
        threshold = thresholds[active]
        weights = threshold / np.maximum(np.abs(residuals[active]), threshold)
        weighted_basis_t = (basis * weights).transpose(0, 2, 1)
        step = np.linalg.solve(
            weighted_basis_t @ basis, weighted_basis_t @ residuals[active]
        )
        updates[active] += step
        residuals[active] -= basis @ step
        loss = _huber_loss(residuals[active], threshold)
        converged = loss <= (1 + TOLERANCE) * _loss_lower_bound(
            residuals[active], weights, threshold
        )
        losses[active[converged]] = loss[converged]
        active = active[~converged]
    return np.column_stack(
        [scales, losses, np.linalg.solve(r_factors, updates)[:, :, 0]]
    )


def _fit_local(rows: DataFrame, starts: DataFrame) -> DataFrame:
    row_expr = vector(["1D", *MODEL.deviations[:-1], MODEL.residual])
    blocks = aggregate(
        lookup_join(rows, starts, STATE_YEAR_KEY).groupBy(*STATE_YEAR_KEY),
        block=f"collect_list({row_expr})",
    )
    slope_updates = {j: f"result[{j + 3}]" for j in range(len(MODEL.predictors))}
    fits = project(
        map_blocks(blocks, _fit_blocks).join(starts, list(STATE_YEAR_KEY)),
        *STATE_YEAR_KEY,
        "n",
        scale="result[0]",
        loss="nanvl(result[1], NULL)",
        intercept=f"intercept + result[2] - {sum_expressions(f'{update} * means[{j}]' for j, update in slope_updates.items())}",
        **{
            name: f"slopes[{j}] + {slope_updates[j]}"
            for j, name in enumerate(MODEL.predictors)
        },
    )
    return fits.filter(f"scale >= {MIN_SCALE}")


def _fit_distributed(rows: DataFrame, starts: DataFrame) -> DataFrame:
    rows = materialize(
        project(
            lookup_join(rows, starts, STATE_YEAR_KEY),
            *rows.columns,
            miss=f"abs({MODEL.residual})",
        )
    )
    scales = project(
        exact_medians(rows, STATE_YEAR_KEY, "miss", "median"),
        *STATE_YEAR_KEY,
        scale=f"{MAD_TO_SIGMA} * median",
    )
    initial_fits = starts.join(
        scales.filter(f"scale >= {MIN_SCALE}"), list(STATE_YEAR_KEY)
    )
    active_fits = materialize(
        project(
            initial_fits, "*", earlier_intercept="double(NULL)", earlier_slopes="slopes"
        )
    )
    finished_fits = []
    for step in range(MAX_STEPS + 1):
        updated_fits = materialize(_irls_step(rows, active_fits))
        stop_condition = "true" if step == MAX_STEPS else "loss IS NOT NULL"
        slopes = {
            name: f"earlier_slopes[{j}]" for j, name in enumerate(MODEL.predictors)
        }
        results = project(
            updated_fits,
            *STATE_YEAR_KEY,
            "n",
            "scale",
            "loss",
            intercept="earlier_intercept",
            **slopes,
        )
        finished_fits.append(results.filter(stop_condition))
        active_fits = updated_fits.filter(f"NOT ({stop_condition})").selectExpr(
            *active_fits.columns
        )
        if active_fits.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished_fits)


def _irls_step(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Run one IRLS iteration and return the updated fit for each group.

    The input coefficients move to the ``earlier_*`` columns, and ``loss`` is non-null only if they have converged.
    The initial fit has no predecessor and weights all rows equally.
    """
    previous_abs_residual = f"abs({MODEL.response} - {prediction('earlier_intercept', 'earlier_slopes', MODEL.predictors)})"
    scored_df = project(
        lookup_join(rows, fits, STATE_YEAR_KEY),
        "*",
        size=f"abs({MODEL.residual})",
        bend=f"{TUNING} * scale",
        pull=f"size * bend / greatest({previous_abs_residual}, bend)",
    )
    moments = MODEL.weighted_moments(
        scored_df,
        STATE_YEAR_KEY,
        weight="bend / greatest(size, bend)",
        scale="max(scale)",
        loss="sum(least(size, bend) * (size - least(size, bend) / 2))",
        shrink="max(bend) / max(greatest(pull, bend))",
        linear="sum(pull * size)",
        square="sum(pull * pull)",
        earlier_intercept="max(intercept)",
        earlier_slopes=vector(
            [f"max(slopes[{j}])" for j in range(len(MODEL.predictors))]
        ),
    )
    lower_bound = "shrink * (linear - shrink * square / 2)"
    return assign(
        MODEL.solve(moments),
        loss=f"IF(loss <= {1 + TOLERANCE} * {lower_bound}, loss, NULL)",
    )
