"""Jobs that fit the fiscal capacity regression, run diagnostics and evaluate alternative models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import (
    alternative,
    bootstrap,
    capacity,
    choice,
    diagnostics,
    fixed_effects,
    peers,
    robust,
)
from rollbook.models.attribution import attribute_index_changes
from rollbook.models.capacity import MODEL
from rollbook.models.pooling import pooled_coefficients
from rollbook.operators.columns import aggregate, project
from rollbook.operators.joins import with_single_row
from rollbook.operators.skyline import skyline
from rollbook.plans.study import StudyDataset
from rollbook.reports.panel import (
    PANEL_KEY,
    REPORT_ROW_KEY,
    STATE_YEAR_KEY,
    deduplicate_panel,
)
from rollbook.session import materialize
from rollbook.sources.tables import OutputTables

ROW_LABELS = (*REPORT_ROW_KEY, "county")
TAX_BASES = ("prop_pp", "sales_pp", "pci")


def _materialize_panel(
    spark: SparkSession,
    input_dir: str,
    label_cols: Sequence[str] = (),
    measures: Sequence[str] = (),
) -> DataFrame:
    """Materialize the model variables and requested columns, so that multi-pass jobs parse them only once."""
    measure_cols = [*MODEL.variables, *measures]
    return materialize(
        StudyDataset(spark, input_dir)
        .panel(measure_cols)
        .selectExpr(*label_cols, *STATE_YEAR_KEY, *measure_cols)
    )


def yearly_regression(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    response: str = MODEL.response,
    predictors: Sequence[str] = MODEL.predictors,
) -> DataFrame:
    """Fit the capacity regression for every state and fiscal year, with classical inference.

    Any panel measure can be used as the response or a predictor. Overwrites the ``coefficients`` table.
    """
    model = choice.panel_model(response, predictors)
    fits = model.fit(
        StudyDataset(spark, input_dir).panel(model.variables), STATE_YEAR_KEY
    )
    return OutputTables(spark, output_dir).publish(
        "coefficients", capacity.coefficient_table(fits, model)
    )


def regression_fit_stats(
    spark: SparkSession,
    input_dir: str,
    response: str = MODEL.response,
    predictors: Sequence[str] = MODEL.predictors,
) -> DataFrame:
    """Report goodness-of-fit statistics for each yearly regression, and whether it is reliable for downstream use."""
    model = choice.panel_model(response, predictors)
    return capacity.fit_statistics(
        model.fit(StudyDataset(spark, input_dir).panel(model.variables), STATE_YEAR_KEY)
    )


def fit_chosen_models(
    spark: SparkSession,
    input_dir: str,
    models: Sequence[tuple[str, str, Sequence[str]]] = choice.USUAL_MODELS,
) -> DataFrame:
    """Fit multiple yearly regressions, each specified as a (name, response, predictors) tuple."""
    models_by_name = choice.named_models(models)
    measures = sorted(
        {name for model in models_by_name.values() for name in model.variables}
    )
    panel = materialize(
        StudyDataset(spark, input_dir)
        .panel(measures)
        .select(*STATE_YEAR_KEY, *measures)
    )
    return choice.model_coefficients(panel, models_by_name)


def select_capacity_predictors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the predictor subset with the lowest cross-validation error on held-out counties."""
    return choice.subset_errors(_materialize_panel(spark, input_dir))


def recompute_fiscal_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute each county's capacity and index from its state's yearly model, alongside the published values."""
    return capacity.recomputed_capacity(
        _materialize_panel(spark, input_dir, ROW_LABELS, ["fc_pp", "adm", "fc_index"])
    )


def capacity_with_recomputed_adm(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how each index would change if the model used the recomputed membership throughout."""
    return capacity.index_with_recomputed_adm(
        StudyDataset(spark, input_dir).comparison([*MODEL.variables, "adm"])
    )


def pupil_weighted_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the yearly model with each county weighted by its pupil count."""
    return capacity.pupil_weighted_coefficients(
        _materialize_panel(spark, input_dir, measures=["adm"])
    )


def regression_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each county's influence on its regression using leverage and Cook's distance."""
    return diagnostics.influence(_materialize_panel(spark, input_dir, ROW_LABELS))


def predictor_collinearity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure multicollinearity among the predictors for each state and year."""
    return diagnostics.collinearity(
        StudyDataset(spark, input_dir).panel(MODEL.variables)
    )


def rounding_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bound the error in each coefficient caused by rounding in the published inputs."""
    return diagnostics.rounding_bounds(_materialize_panel(spark, input_dir))


def next_year_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest model stability by predicting each year's revenue with the previous year's fit."""
    return diagnostics.backtest(_materialize_panel(spark, input_dir))


def bootstrap_coefficients(
    spark: SparkSession, input_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap heteroskedasticity-robust standard errors and confidence intervals for the yearly coefficients."""
    return bootstrap.bootstrap_intervals(
        _materialize_panel(spark, input_dir, REPORT_ROW_KEY), seed
    )


def robust_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refit the yearly model with the Huber loss to reduce the influence of outliers and misprints."""
    return robust.huber_fits(_materialize_panel(spark, input_dir))


def two_way_fixed_effects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the slopes over each state's full panel with county and year fixed effects."""
    return fixed_effects.within_slopes(
        deduplicate_panel(StudyDataset(spark, input_dir).panel(MODEL.variables))
    )


def alternative_capacity_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare a per-state nonlinear revenue model with a single linear model, holding out the latest two years."""
    return alternative.held_out_predictions(
        deduplicate_panel(StudyDataset(spark, input_dir).panel(MODEL.variables))
    )


def peer_county_clusters(
    spark: SparkSession, input_dir: str, seed: int = 0
) -> DataFrame:
    """Cluster the latest fiscal year's counties into peer groups by tax base, income and pupil share."""
    panel = materialize(StudyDataset(spark, input_dir).panel(MODEL.predictors))
    latest_year_rows = with_single_row(
        panel, aggregate(panel, latest="max(fy)"), ["latest"]
    ).filter("fy = latest")
    return peers.peer_clusters(deduplicate_panel(latest_year_rows), seed=seed)


def partially_pooled_models(
    spark: SparkSession, input_dir: str, held_out_every: int = 5
) -> DataFrame:
    """Estimate yearly coefficients for every state, even those with few counties, by partial pooling across states.

    The 'full' run trains on all complete rows. The 'test' run holds out rows whose ``row_no`` is a multiple of
    ``held_out_every`` for evaluation.
    """
    run_expr = f"explode(IF(row_no % {int(held_out_every)} = 0, array('full'), array('full', 'test')))"
    training_rows = project(
        StudyDataset(spark, input_dir).panel(MODEL.variables), "*", run=run_expr
    )
    coefficients = pooled_coefficients(
        training_rows, MODEL, pool=["run", "fy"], group=["state_id"]
    )
    return coefficients.select(
        "run", *STATE_YEAR_KEY, "n", "intercept", *MODEL.predictors
    )


def explain_index_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each county's yearly capacity index change to its predictors, pupil count and the model refit."""
    return attribute_index_changes(
        _materialize_panel(spark, input_dir, ROW_LABELS, ["adm"])
    )


def unbeaten_counties(
    spark: SparkSession, input_dir: str, bases: Sequence[str] = TAX_BASES
) -> DataFrame:
    """Return the skyline (Pareto frontier) of counties over the tax bases for each state and fiscal year.

    ``in_all_states`` flags the counties that are also non-dominated across all states in that year.
    """
    counties = materialize(
        deduplicate_panel(StudyDataset(spark, input_dir).panel(bases)).select(
            *PANEL_KEY, *bases
        )
    )
    state_skyline = materialize(skyline(counties, STATE_YEAR_KEY, bases))
    global_skyline = project(
        skyline(state_skyline, ["fy"], bases), *PANEL_KEY, in_all_states="true"
    )
    return state_skyline.join(global_skyline, list(PANEL_KEY), "left").fillna(
        False, "in_all_states"
    )
