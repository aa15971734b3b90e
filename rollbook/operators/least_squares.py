"""Least squares regression for any number of groups of any size, in a single aggregation.

Each group is reduced to its means and centred cross-products, which Spark merges across tasks without
catastrophic cancellation. The sweep operator (Goodnight, "A Tutorial on the SWEEP Operator", 1979) is then applied
to each small matrix in predictor order, which also detects predictors that are collinear with earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollbook.functions.conditions import all_present
from rollbook.functions.numbers import sum_expressions
from rollbook.functions.text import comma_separated, quote
from rollbook.operators.columns import aggregate, compute_once, project

INTERCEPT = "(Intercept)"

# A variable counts as fully explained once less than this fraction of its variance remains.
EXPLAINED_TOLERANCE = 1e-10


def vector(entries: Sequence[str]) -> str:
    """Build a SQL array expression from ``entries``."""
    return f"array({comma_separated(entries)})"


def symmetric_matrix(size: int, entry_fn: Callable[[int, int], str]) -> str:
    """Build a symmetric matrix (an array of rows) from its upper triangle. Spark computes duplicate aggregates once."""
    return vector(
        [
            vector([entry_fn(min(i, j), max(i, j)) for j in range(size)])
            for i in range(size)
        ]
    )


def prediction(intercept: str, slopes: str, values: Iterable[str]) -> str:
    """Build the linear predictor: ``intercept`` plus the dot product of the ``slopes`` array and ``values``."""
    return sum_expressions(
        [intercept, *(f"{slopes}[{j}] * {value}" for j, value in enumerate(values))]
    )


def sweep(matrix: str, min_pivot: str, max_rank: str) -> str:
    """Build an expression that sweeps a cross-product ``matrix`` on every variable except the last, the response.

    Variable ``k`` is dropped unless its residual sum of squares exceeds ``min_pivot``, an expression in ``k``,
    and fewer than ``max_rank`` variables have been retained. In the result, a dropped variable's row and column
    are zero, the retained block is the negated inverse, the last column holds the slopes, and the bottom-right
    entry is the residual sum of squares.
    """
    rank = "size(filter(m, (line, i) -> i < k AND line[i] < 0))"
    pivoted = """CASE WHEN i != k AND j != k THEN v - line[k] * m[k][j] / m[k][k]
                      WHEN i != j THEN v / m[k][k] ELSE -1 / v END"""
    return f"""aggregate(sequence(0, size({matrix}) - 2), CAST({matrix} AS array<array<double>>), (m, k) ->
        IF(m[k][k] > {min_pivot} AND {rank} < {max_rank},
           transform(m, (line, i) -> transform(line, (v, j) -> {pivoted})),
           transform(m, (line, i) -> transform(line, (v, j) -> IF(i = k OR j = k, 0D, v)))))"""


@dataclass(frozen=True)
class LinearModel:
    """Linear regression of the ``response`` column on an intercept and the ``predictors`` columns.

    A fit is one row per group with ``n``, ``n_terms``, ``df``, ``rss``, ``tss``, ``intercept``, the sum of
    weights ``weight``, the arrays ``means`` and ``slopes``, and ``inverse``, the inverse of the predictors'
    centred cross-product matrix in row-major order. A dropped predictor has a zero slope, row and column.
    """

    response: str
    predictors: tuple[str, ...]

    @property
    def variables(self) -> tuple[str, ...]:
        return (*self.predictors, self.response)

    @property
    def terms(self) -> tuple[str, ...]:
        return (INTERCEPT, *self.predictors)

    @property
    def is_complete(self) -> str:
        """SQL predicate that is true for rows with no missing model variables."""
        return all_present(self.variables)

    @property
    def fitted(self) -> str:
        """SQL expression for the fitted value of a row joined to a fit."""
        return prediction("intercept", "slopes", self.predictors)

    @property
    def residual(self) -> str:
        return f"({self.response} - {self.fitted})"

    @property
    def deviations(self) -> list[str]:
        """SQL expressions for each variable's deviation from its mean, for a row joined to a fit."""
        return [f"({name} - means[{j}])" for j, name in enumerate(self.variables)]

    def fit(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit an ordinary least squares model per group, using only complete rows."""
        return self.solve(self.moments(rows, keys))

    def moments(
        self, rows: DataFrame, keys: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Compute ``n``, ``weight``, ``means`` and centred ``products`` over each group's complete rows."""

        def cross_product(i: int, j: int) -> str:
            a, b = self.variables[i], self.variables[j]
            # Rounding error from merging partial means can give a constant column a tiny nonzero variance.
            return f"count(*) * {f'IF(min({a}) < max({a}), var_pop({a}), 0)' if i == j else f'covar_pop({a}, {b})'}"

        return aggregate(
            rows.filter(self.is_complete).groupBy(*keys),
            n="count(*)",
            weight="double(count(*))",
            means=vector([f"avg({name})" for name in self.variables]),
            products=symmetric_matrix(len(self.variables), cross_product),
            **aggregates,
        )

    def mergeable_moments(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute ``moments`` plus ``constants``: each constant variable's value, so a merge can still detect it."""
        constants = vector(
            [
                f"IF(min({name}) = max({name}), min({name}), NULL)"
                for name in self.variables
            ]
        )
        return self.moments(rows, keys, constants=constants)

    def merge_moments(
        self, new: DataFrame, existing: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Combine ``new`` mergeable moments with any ``existing`` ones, using the Chan, Golub and LeVeque update."""
        old = project(existing, *keys, old="struct(n, means, products, constants)")
        joined = project(
            new.join(old, list(keys), "left"),
            "*",
            share="old.n / (n + old.n)",
            apart="zip_with(old.means, means, (a, b) -> a - b)",
            common="zip_with(old.constants, constants, (a, b) -> IF(a = b, a, NULL))",
        )
        product = "IF(i = j AND common[i] IS NOT NULL, 0, v + old.products[i][j] + apart[i] * apart[j] * n * share)"
        pooled = {
            "n": "n + old.n",
            "weight": "weight + old.n",
            "means": "zip_with(means, apart, (mean, gap) -> mean + gap * share)",
            "products": f"transform(products, (line, i) -> transform(line, (v, j) -> {product}))",
            "constants": "common",
        }
        return project(
            joined,
            *keys,
            **{
                name: f"IF(old IS NULL, {name}, {expr})"
                for name, expr in pooled.items()
            },
        )

    def weighted_moments(
        self, rows: DataFrame, keys: Sequence[str], weight: str, **aggregates: str
    ) -> DataFrame:
        """Compute ``moments`` with a positive ``weight``, for complete rows joined to a previous fit.

        Spark has no weighted covariance, so this uses plain sums, centred on that fit's means to keep them small.
        """
        n_vars = len(self.variables)
        centred = project(
            rows,
            "*",
            _w=weight,
            **{f"_d{j}": expr for j, expr in enumerate(self.deviations)},
        )
        return aggregate(
            centred.groupBy(*keys),
            n="count(*)",
            weight="sum(_w)",
            means=vector(
                [f"max(means[{j}]) + sum(_w * _d{j}) / sum(_w)" for j in range(n_vars)]
            ),
            products=symmetric_matrix(
                n_vars,
                lambda i, j: f"sum(_w * _d{i} * _d{j}) - sum(_w * _d{i}) * sum(_w * _d{j}) / sum(_w)",
            ),
            **aggregates,
        )

    def solve(self, moments: DataFrame) -> DataFrame:
        """Solve the normal equations for each row of ``moments``, returning one fit per row."""
        p = len(self.predictors)
        min_pivot = f"{EXPLAINED_TOLERANCE} * products[k][k]"
        swept = compute_once(
            moments, swept=sweep("products", min_pivot, max_rank="n - 1")
        )
        tss = f"products[{p}][{p}]"
        rss = f"swept[{p}][{p}]"
        n_terms = sum_expressions(
            ["1", *(f"int(swept[{j}][{j}] < 0)" for j in range(p))]
        )
        solved = compute_once(
            swept,
            n_terms=n_terms,
            df=f"n - {n_terms}",
            tss=tss,
            rss=f"IF(n > {n_terms} AND {tss} > 0 AND {rss} >= {EXPLAINED_TOLERANCE} * {tss}, {rss}, 0)",
            slopes=vector([f"IF({tss} > 0, swept[{j}][{p}], 0)" for j in range(p)]),
            inverse=vector(
                [f"0 - swept[{i}][{j}]" for i in range(p) for j in range(p)]
            ),
        )
        slopes_dot_means = sum_expressions(
            f"slopes[{j}] * means[{j}]" for j in range(p)
        )
        return project(
            solved.drop("products", "swept"),
            "*",
            intercept=f"means[{p}] - {slopes_dot_means}",
        )

    def inverse(self, i: int | str, j: int | str) -> str:
        """Build an expression for entry (``i``, ``j``) of a fit's ``inverse`` matrix."""
        return f"get(inverse, {i} * {len(self.predictors)} + {j})"

    def inverse_times(self, values: Sequence[str]) -> list[str]:
        """Build the matrix-vector product of a fit's ``inverse`` and ``values``, which has one entry per predictor."""
        indices = range(len(self.predictors))
        return [
            sum_expressions(f"{self.inverse(i, j)} * {values[j]}" for j in indices)
            for i in indices
        ]

    def coefficients(
        self, fits: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per fit and term, with ``passthrough_cols``, the estimate, standard error and t value.

        All three statistics are null for a dropped predictor. A perfect fit has null standard errors and t values.
        """
        means = [f"means[{j}]" for j in range(len(self.predictors))]
        quadratic_form = sum_expressions(
            f"{mean} * {entry}" for mean, entry in zip(means, self.inverse_times(means))
        )
        exprs = [f"{quote(INTERCEPT)}, 0, intercept, 1 / weight + {quadratic_form}"] + [
            f"{quote(name)}, {j + 1}, slopes[{j}], {self.inverse(j, j)}"
            for j, name in enumerate(self.predictors)
        ]
        terms = fits.selectExpr(
            "*",
            f"stack({len(exprs)}, {comma_separated(exprs)}) AS (term, term_order, value, spread)",
        )
        return project(
            terms,
            *passthrough_cols,
            "term",
            "term_order",
            estimate="IF(spread > 0 OR term_order = 0, value, NULL)",
            std_error="IF(spread > 0 AND rss > 0, sqrt(spread * rss / df), NULL)",
            t_value="try_divide(value, std_error)",
        )
