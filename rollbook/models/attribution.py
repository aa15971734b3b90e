"""Attribute the year-over-year change in each county's capacity index to its factors, using exact Shapley values.

The index is a share of the state total, so factors interact and sequential attribution would depend on their order.
A factor's Shapley value is its marginal effect averaged over all orderings. This requires the index for every
coalition of factors, where those in the coalition take the new year's values in all counties and the rest keep the
previous year's. One aggregation computes each state's total for all coalitions, and the rest is row-level arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import DataFrame

from rollbook.functions.conditions import all_present
from rollbook.functions.windows import adjacent_period_value
from rollbook.models.capacity import MODEL, get_valid_fits
from rollbook.operators.columns import aggregate, compute_once, project
from rollbook.operators.joins import lookup_join
from rollbook.operators.least_squares import vector
from rollbook.reports.panel import PANEL_KEY, STATE_YEAR_KEY, deduplicate_panel
from rollbook.session import materialize

INPUT_MEASURES = (*MODEL.predictors, "adm")
FACTORS = (*INPUT_MEASURES, "formula")

# A coalition is encoded as a bitmask with one bit per factor.
ALL_FACTORS_MASK = 2 ** len(FACTORS) - 1

# Effects smaller than this are treated as floating-point noise.
MIN_EFFECT = 1e-12


def attribute_index_changes(panel: DataFrame) -> DataFrame:
    """Return each county's ``index_before``, ``index_after`` and a ``by_<factor>`` contribution for each factor.

    A state-year is included if its fit and the previous year's are valid and no coalition total is 0. A county is
    included if its first-published records have all predictors and a positive pupil count in both years.
    ``panel`` is read twice.
    """
    counties = deduplicate_panel(panel).filter(
        f"{all_present(MODEL.predictors)} AND adm > 0"
    )
    measures = _with_previous_year(
        counties, ["state_id", "county"], "figures", vector(INPUT_MEASURES)
    )
    coefficients = _with_previous_year(
        get_valid_fits(panel),
        ["state_id"],
        "formula",
        "array_append(slopes, intercept)",
    )
    inputs_df = materialize(lookup_join(measures, coefficients, STATE_YEAR_KEY))

    coalitions_df = _with_capacities(inputs_df).selectExpr(
        *STATE_YEAR_KEY, "posexplode(capacities) AS (moved, capacity)"
    )
    coalition_sums = aggregate(
        coalitions_df.groupBy(*STATE_YEAR_KEY, "moved"), total="sum(capacity)"
    )
    totals = aggregate(
        coalition_sums.groupBy(*STATE_YEAR_KEY),
        totals="sort_array(collect_list(struct(moved, total))).total",
    )
    indexes_df = compute_once(
        _with_capacities(
            lookup_join(
                inputs_df,
                totals.filter("NOT array_contains(totals, 0D)"),
                STATE_YEAR_KEY,
            )
        ),
        indexes="zip_with(capacities, totals, (capacity, total) -> 100 * (capacity / total))",
    )
    effects = {
        f"by_{factor}": shapley_value("indexes", i, len(FACTORS))
        for i, factor in enumerate(FACTORS)
    }
    return project(
        compute_once(indexes_df, **effects),
        *PANEL_KEY,
        index_before="indexes[0]",
        index_after=f"indexes[{ALL_FACTORS_MASK}]",
        **{name: f"IF(abs({name}) < {MIN_EFFECT}, 0, {name})" for name in effects},
    )


def shapley_value(coalition_values: str, player: int, n_players: int) -> str:
    """Build the SQL expression for a player's Shapley value from an array of coalition values indexed by bitmask."""
    coalitions = [mask for mask in range(2**n_players) if not mask >> player & 1]
    weights = [
        1 / (n_players * comb(n_players - 1, mask.bit_count())) for mask in coalitions
    ]
    terms = vector(
        [
            f"struct({mask} AS others, {weight!r}D AS weight)"
            for mask, weight in zip(coalitions, weights)
        ]
    )
    marginal_contribution = f"{coalition_values}[term.others + {2**player}] - {coalition_values}[term.others]"
    return f"aggregate({terms}, 0D, (value, term) -> value + term.weight * ({marginal_contribution}))"


def _with_previous_year(
    df: DataFrame, keys: Sequence[str], output_col: str, value_expr: str
) -> DataFrame:
    """Pair the previous and current year's ``value_expr`` in ``output_col``, dropping rows with no previous value."""
    current_df = project(df, *keys, "fy", now=value_expr)
    paired_df = project(
        current_df, "*", before=adjacent_period_value("now", keys, "fy", -1)
    ).filter("before IS NOT NULL")
    return project(paired_df, *keys, "fy", **{output_col: "array(before, now)"})


def _with_capacities(df: DataFrame) -> DataFrame:
    """Add ``capacities``: fitted value times pupil count for every coalition. Each factor doubles the array length."""
    n_predictors = len(MODEL.predictors)
    terms = "transform(figures, year -> own[j] * year[j])"
    expanded_sums = (
        f"flatten(transform({terms}, term -> transform(sums, so_far -> so_far + term)))"
    )
    fitted = f"aggregate(sequence(0, {n_predictors - 1}), array(own[{n_predictors}]), (sums, j) -> {expanded_sums})"
    pupil_counts = f"transform(figures, year -> year[{n_predictors}])"
    scaled = f"flatten(transform({pupil_counts}, n -> transform(values, value -> value * n)))"
    return compute_once(
        df,
        capacities=f"flatten(transform(transform(formula, own -> {fitted}), values -> {scaled}))",
    )
