"""Partially pooled regressions, which give usable coefficients even for a single-row group.

Within a *pool*, each group's coefficients are drawn from a shared normal prior, and each group has its own noise
variance. The prior is estimated by expectation-maximisation (EM; Laird and Ware, "Random-Effects Models for
Longitudinal Data", 1982). A group's estimate is its posterior mean, which is close to the unpooled fit for a large
group and shrinks to the pool mean where the group's data is uninformative.

The input is scanned once to compute per-group moments. Each iteration solves a small linear system per group on the
executors and collects only one row of sufficient statistics per pool to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from rollbook.operators.columns import aggregate, project
from rollbook.operators.least_squares import LinearModel
from rollbook.session import materialize

# Prior between-group variance of each coefficient, and the weight of that prior as a number of groups.
# All variances here and below are in the pool's standardised units.
PRIOR_SPREAD, PRIOR_GROUPS = 0.01, 2

# The pool's noise variance: its prior weight as a number of rows in a group, its initial value and its lower bound.
PRIOR_ROWS = 4
FIRST_NOISE = 0.2
NOISE_FLOOR = 1e-6
NOISE_STEPS = 3

# A pool has converged when an iteration changes its distribution and noise variance by less than this fraction.
CONVERGENCE_TOLERANCE = 0.02


class PoolParameters(NamedTuple):
    """Parameters shared by the groups in a pool.

    ``centre`` and ``scale`` standardise the variables. In those units, ``mean`` and ``spread`` are the mean and
    covariance of the coefficients, and ``noise`` is the noise variance.
    """

    centre: np.ndarray
    scale: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    noise: float


class GroupMoments(NamedTuple):
    """Moments for a batch of groups from the same pool."""

    n: np.ndarray
    means: np.ndarray
    products: np.ndarray

    def posterior(
        self, pool: PoolParameters
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each group's posterior mean (intercept first), covariance and expected residual sum of squares."""
        means = np.column_stack(
            [np.ones(len(self.n)), (self.means - pool.centre) / pool.scale]
        )
        gram = self.n[:, None, None] * means[:, :, None] * means[:, None, :]
        gram[:, 1:, 1:] += self.products / np.outer(pool.scale, pool.scale)
        xx = gram[:, :-1, :-1]
        xy = gram[:, :-1, -1]
        yy = gram[:, -1, -1]

        precision = np.linalg.inv(pool.spread)
        noise_var = np.full(len(self.n), pool.noise)
        for _ in range(NOISE_STEPS):
            covariance = np.linalg.inv(xx / noise_var[:, None, None] + precision)
            posterior_mean = np.einsum(
                "gij,gj->gi",
                covariance,
                xy / noise_var[:, None] + precision @ pool.mean,
            )
            second_moment = (
                covariance + posterior_mean[:, :, None] * posterior_mean[:, None, :]
            )
            rss = np.maximum(
                yy
                - 2 * (posterior_mean * xy).sum(axis=1)
                + (xx * second_moment).sum(axis=(1, 2)),
                0,
            )
            noise_var = np.maximum(
                (rss + PRIOR_ROWS * pool.noise) / (self.n + PRIOR_ROWS), NOISE_FLOOR
            )
        return posterior_mean, covariance, rss


def pooled_coefficients(
    df: DataFrame, model: LinearModel, pool: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Estimate partially pooled coefficients for each ``pool`` and ``group`` with at least one complete row.

    The result has ``n``, ``intercept`` and a slope column named after each predictor. Pools are fitted independently
    and must have low cardinality (years, for example). All coefficients are finite, and a predictor that is constant
    across the pool gets a slope of 0.
    """
    moments = materialize(model.moments(df, [*pool, *group]))
    pool_params = _initialize_pools(moments, pool, len(model.variables))
    active_pools = dict(pool_params)
    while active_pools:
        group_stats = _map_groups(
            moments, pool, active_pools, _expectation_step
        ).selectExpr(*pool, "posexplode(result)")
        summed_stats = aggregate(group_stats.groupBy(*pool, "pos"), total="sum(col)")
        pool_stats = aggregate(
            summed_stats.groupBy(*pool),
            totals="sort_array(collect_list(struct(pos, total))).total",
        )
        updated_params = {
            tuple(key): _maximization_step(pool_params[tuple(key)], np.array(stats))
            for *key, stats in pool_stats.collect()
        }
        active_pools = {
            key: params
            for key, params in updated_params.items()
            if _exceeds_tolerance(pool_params[key], params)
        }
        pool_params |= updated_params

    fitted_df = _map_groups(moments, pool, pool_params, _posterior_coefficients)
    terms = {
        name: f"result[{index}]"
        for index, name in enumerate(["intercept", *model.predictors])
    }
    return project(fitted_df, *pool, *group, "n", **terms)


def _initialize_pools(
    moments: DataFrame, pool: Sequence[str], n_variables: int
) -> dict[tuple, PoolParameters]:
    agg_exprs = {
        f"mean_{j}": f"sum(n * means[{j}]) / sum(n)" for j in range(n_variables)
    }
    agg_exprs |= {
        f"square_{j}": f"sum(products[{j}][{j}] + n * means[{j}] * means[{j}]) / sum(n)"
        for j in range(n_variables)
    }
    initial_params = {}
    for row in aggregate(moments.groupBy(*pool), **agg_exprs).collect():
        centre, mean_square = np.array(row[len(pool) :]).reshape(2, n_variables)
        # Floating-point cancellation can give a constant a tiny variance. Scaling by it would amplify rounding error.
        variance = np.where(
            mean_square - centre**2 > 1e-12 * mean_square,
            mean_square - centre**2,
            np.maximum(mean_square, 1),
        )
        prior_covariance = PRIOR_SPREAD * np.eye(n_variables)
        initial_params[row[: len(pool)]] = PoolParameters(
            centre,
            np.sqrt(variance),
            np.zeros(n_variables),
            prior_covariance,
            FIRST_NOISE,
        )
    return initial_params


def _expectation_step(groups: GroupMoments, pool: PoolParameters) -> np.ndarray:
    posterior_mean, covariance, rss = groups.posterior(pool)
    deviations = posterior_mean - pool.mean
    matrices = [covariance, deviations[:, :, None] * deviations[:, None, :], deviations]
    return np.column_stack(
        [
            np.ones(len(deviations)),
            groups.n,
            rss,
            *(m.reshape(len(m), -1) for m in matrices),
        ]
    )


def _maximization_step(pool: PoolParameters, stats: np.ndarray) -> PoolParameters:
    """Update the pool parameters from the sufficient statistics.

    The mean is set to its generalised least squares estimate. The covariance is updated only when the step in the
    mean has a Mahalanobis length below 1.
    """
    n_coefficients = len(pool.mean)
    (n_groups, n_rows, rss), matrices = stats[:3], stats[3:].reshape(-1, n_coefficients)
    covariance = matrices[:n_coefficients]
    scatter = matrices[n_coefficients:-1]
    deviation_sum = matrices[-1]

    precision = np.linalg.inv(pool.spread)
    information = (
        n_groups * precision
        - precision @ covariance @ precision
        + np.eye(n_coefficients)
    )
    step = np.linalg.solve(information, precision @ deviation_sum - pool.mean)
    pool_covariance = (
        covariance + scatter + PRIOR_GROUPS * PRIOR_SPREAD * np.eye(n_coefficients)
    ) / (n_groups + PRIOR_GROUPS)
    is_mean_stable = step @ precision @ step < 1
    noise_var = max(rss / n_rows, NOISE_FLOOR)
    return pool._replace(
        mean=pool.mean + step,
        spread=pool_covariance if is_mean_stable else pool.spread,
        noise=noise_var,
    )


def _exceeds_tolerance(old: PoolParameters, new: PoolParameters) -> bool:
    relative_changes = (
        np.linalg.norm(new.mean - old.mean) / np.sqrt(np.trace(new.spread)),
        np.linalg.norm(new.spread - old.spread) / np.linalg.norm(new.spread),
        abs(new.noise - old.noise) / (new.noise + PRIOR_SPREAD),
    )
    return max(relative_changes) > CONVERGENCE_TOLERANCE


def _posterior_coefficients(groups: GroupMoments, pool: PoolParameters) -> np.ndarray:
    coefficients = groups.posterior(pool)[0] * pool.scale[-1]
    slopes = coefficients[:, 1:] / pool.scale[:-1]
    return np.column_stack(
        [pool.centre[-1] + coefficients[:, 0] - slopes @ pool.centre[:-1], slopes]
    )


def _map_groups(
    moments: DataFrame,
    keys: Sequence[str],
    pool_params: dict[tuple, PoolParameters],
    func: Callable[[GroupMoments, PoolParameters], np.ndarray],
) -> DataFrame:
    """Apply ``func`` to the groups in each pool, replacing their moments with the array column ``result``.

    Groups whose pool is not in ``pool_params`` are dropped.
    """
    passthrough_df = moments.drop("means", "products")
    passthrough_cols = passthrough_df.columns

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_pdf = batch.select(list(keys)).to_pandas()
            for key, members in keys_pdf.groupby(list(keys)):
                if key in pool_params:
                    pool_batch = batch.take(members.index.to_numpy())
                    n_variables = len(pool_params[key].mean)
                    means = (
                        pool_batch["means"]
                        .flatten()
                        .to_numpy()
                        .reshape(-1, n_variables)
                    )
                    products = (
                        pool_batch["products"]
                        .flatten()
                        .flatten()
                        .to_numpy()
                        .reshape(-1, n_variables, n_variables)
                    )
                    result = func(
                        GroupMoments(pool_batch["n"].to_numpy(), means, products),
                        pool_params[key],
                    )
                    yield pool_batch.select(passthrough_cols).append_column(
                        "result", pa.array(list(result))
                    )

    return moments.mapInArrow(
        process_batches,
        passthrough_df.schema.toNullable().add("result", ArrayType(DoubleType())),
    )
