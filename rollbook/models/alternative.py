"""A more flexible model of revenue per pupil, evaluated against a pooled linear baseline on the latest years.

Revenue is nonlinear in the tax base, drifts over time, and follows different rules in each state.
The model therefore adds the year and the square roots of the monetary predictors to the baseline features, and is
fitted per state. The pooled covariances act as a prior with the weight of a few rows, which regularizes small states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.numbers import finite
from rollbook.models.capacity import MODEL
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import lookup_join, with_single_row
from rollbook.operators.least_squares import LinearModel
from rollbook.reports.panel import PANEL_KEY, RATIO_COLUMNS
from rollbook.session import materialize

TEST_YEARS = 2
PRIOR_WEIGHT_ROWS = 5

FEATURES = {
    f"root_{name}": f"sign({name}) * sqrt(abs({name}))"
    for name in MODEL.predictors
    if name not in RATIO_COLUMNS
}
FLEXIBLE_MODEL = LinearModel(MODEL.response, (*MODEL.predictors, *FEATURES, "fy"))
COEFFICIENTS = ("intercept", "slopes")


def held_out_predictions(
    counties: DataFrame, test_years: int = TEST_YEARS
) -> DataFrame:
    """Return both models' predictions for the latest ``test_years``, training only on earlier years."""
    complete_df = counties.filter(MODEL.is_complete).selectExpr(
        *PANEL_KEY, *MODEL.variables
    )
    features_df = project(materialize(complete_df), "*", **FEATURES)
    years = aggregate(features_df, years="sort_array(collect_set(fy))").first().years
    is_test = f"fy >= {years[-test_years]}" if len(years) > test_years else "false"
    train_df = features_df.filter(f"NOT {is_test}")
    test_df = features_df.filter(is_test)

    pooled_moments = materialize(FLEXIBLE_MODEL.moments(train_df, []))
    baseline_df = _predict(
        with_single_row(test_df, MODEL.fit(train_df, []), COEFFICIENTS),
        MODEL,
        "linear_prediction",
    )
    pooled_df = _predict(
        with_single_row(
            baseline_df, FLEXIBLE_MODEL.solve(pooled_moments), COEFFICIENTS
        ),
        FLEXIBLE_MODEL,
        "for_any_state",
    )
    predictions_df = _predict(
        lookup_join(
            pooled_df, _fit_state_models(train_df, pooled_moments), ["state_id"], "left"
        ),
        FLEXIBLE_MODEL,
        "for_own_state",
    )
    return project(
        predictions_df,
        *PANEL_KEY,
        MODEL.response,
        "linear_prediction",
        model_prediction=f"coalesce({finite('for_own_state')}, {finite('for_any_state')}, 0)",
    )


def _predict(df: DataFrame, model: LinearModel, output_col: str) -> DataFrame:
    return project(df, "*", **{output_col: model.fitted}).drop(*COEFFICIENTS)


def _fit_state_models(train_df: DataFrame, pooled_moments: DataFrame) -> DataFrame:
    prior = project(
        pooled_moments,
        loan=f"transform(products, line -> transform(line, v -> {PRIOR_WEIGHT_ROWS} * v / n))",
    )
    regularized_moments = assign(
        with_single_row(
            FLEXIBLE_MODEL.moments(train_df, ["state_id"]), prior, ["loan"]
        ),
        n=f"n + {len(FLEXIBLE_MODEL.predictors)}",
        products="zip_with(products, loan, (own, lent) -> zip_with(own, lent, (a, b) -> a + b))",
    )
    return FLEXIBLE_MODEL.solve(regularized_moments).selectExpr(
        "state_id", *COEFFICIENTS
    )
