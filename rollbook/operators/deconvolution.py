"""Reconstruct many short series from their trailing means, tolerating missing or incorrect means.

Inverting the means sequentially propagates a single error to all later values. Each series is therefore fitted as a
whole, with three penalties: residuals against the observed means, first differences (favouring few level changes), and
the values themselves (favouring sparsity). The penalties are logarithmic, so one outlier or one large change costs less
than many moderate ones (Candès, Wakin and Boyd, "Enhancing Sparsity by Reweighted l1 Minimization", 2008). This
objective has many local minima, so iteratively reweighted least squares starts from the convex L1 penalty and
transitions gradually. A final fit matches the inlier means exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline

from rollbook.operators.columns import aggregate

# Penalty weights and noise thresholds for mean residuals, first differences and values, in that order.
PENALTY_STRENGTHS = (1.0, 0.3, 0.1)
NOISE_LEVELS = (1.0, 10.0, 3.0)

# The final difference is penalised less because no later mean can confirm it yet.
LAST_STEP_STRENGTH = 0.1

# Exponent schedule: each iteration weights a term by the reciprocal of its previous residual raised to this power.
POWERS = (*[1.0] * 8, *np.linspace(1, 2, 6), *[2.0] * 10)

# The weight for terms treated as equality constraints, and the minimum weight, which keeps the system non-singular.
EXACT, NEGLIGIBLE = 100.0, 1e-11

# Approximate number of design matrix entries a task holds in memory at once.
ENTRIES_PER_STEP = 2**20


def invert_rolling_mean(
    df: DataFrame, keys: Sequence[str], order_col: str, mean: str, window: str
) -> DataFrame:
    """Estimate the ``value`` at each ``order_col`` from its trailing ``mean`` over ``window`` rows, in whole units.

    A mean is ignored if it is null or non-finite, or if its window starts before the series. A series with no valid
    means is all zeros. ``order_col`` must be unique within a series, and series length must be bounded by the number
    of calendar periods.
    """
    point_expr = f"struct({order_col}, double({mean}) AS mean, int({window}) AS width)"
    series_df = aggregate(
        df.groupBy(*keys), points=f"sort_array(collect_list({point_expr}))"
    )
    fitted_df = series_df.withColumn(
        "value", arrow_udf(_fit_batch, "array<double>")("points.mean", "points.width")
    )
    return fitted_df.select(
        *keys, inline(arrays_zip(col("points")[order_col].alias(order_col), "value"))
    )


def _fit_batch(means: pa.Array, widths: pa.Array) -> pa.Array:
    """Fit an Arrow batch of series, vectorising across series of equal length."""
    lengths = means.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    means, widths = (
        list_array.flatten().to_numpy(zero_copy_only=False)
        for list_array in (means, widths)
    )
    values = np.zeros(len(means))
    for length in np.unique(lengths).tolist():
        indices = offsets[:-1][lengths == length, None] + np.arange(length)
        for chunk in np.array_split(
            indices,
            min(3 * length * indices.size // ENTRIES_PER_STEP + 1, len(indices)),
        ):
            values[chunk] = fit_series(means[chunk], widths[chunk])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def fit_series(means: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Reconstruct equal-length series from their trailing means. Both inputs and the result have one row per series."""
    n_series, length = means.shape
    lags = np.subtract.outer(np.arange(length), np.arange(length))
    is_valid = np.isfinite(means) & (widths >= 1) & (widths <= np.arange(1, length + 1))
    window_sizes = np.where(is_valid, widths, 0)[:, :, None]
    averaging_matrix = ((lags >= 0) & (lags < window_sizes)) / np.maximum(
        window_sizes, 1
    )
    penalty_matrix = np.vstack([np.diff(np.eye(length), axis=0), np.eye(length)])
    design = np.concatenate(
        [
            averaging_matrix,
            np.broadcast_to(penalty_matrix, (n_series, *penalty_matrix.shape)),
        ],
        axis=1,
    )
    targets = np.pad(np.where(is_valid, means, 0), ((0, 0), (0, len(penalty_matrix))))[
        :, :, None
    ]
    strengths, noise_levels, is_difference = (
        np.repeat(per_penalty, [length, length - 1, length])[:, None]
        for per_penalty in (PENALTY_STRENGTHS, NOISE_LEVELS, (False, True, False))
    )
    strengths[np.flatnonzero(is_difference)[-1:]] = LAST_STEP_STRENGTH

    def solve_weighted(weights: np.ndarray) -> np.ndarray:
        weighted_design_t = (design * np.maximum(weights, NEGLIGIBLE)).mT
        return np.linalg.solve(weighted_design_t @ design, weighted_design_t @ targets)

    weights = strengths
    for power in POWERS:
        residuals = design @ solve_weighted(weights) - targets
        weights = strengths / np.hypot(residuals, noise_levels) ** power
    return solve_weighted(
        np.where(~is_difference & (np.abs(residuals) <= noise_levels), EXACT, weights)
    )[:, :, 0]
