"""Test the regression jobs against NumPy reference results computed from row-level data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from rollbook.models import robust
from rollbook.models.bootstrap import bootstrap_intervals
from rollbook.models.robust import huber_fits
from rollbook.operators.least_squares import LinearModel
from rollbook.plans import models
from rollbook.plans.steps.reports import yearly_estimates
from rollbook.plans.study import StudyDataset
from rollbook.session import materialize
from rollbook.sources.inputs import SCHEMAS
from tests import brute_force
from tests.brute_force import PREDICTORS, TERMS, LeastSquaresFit, drop_incomplete_rows
from tests.building import land, make_report_rows, read_table_rows
from tests.comparing import assert_rows, run_definition

ROW_KEY = ["report_id", "page", "row_no"]
GROUP_KEY = ["state_id", "fy"]
TOLERANCE = 1e-7


def make_degenerate_states() -> dict[int, list[np.ndarray]]:
    """Generate edge-case data by state and year, with revenue in the first column followed by the predictors."""
    rng = np.random.default_rng(4)
    states = {
        state: [rng.integers(10, 90, (20, 6)).astype(float) for _ in range(3)]
        for state in range(8001, 8009)
    }
    for year in range(3):
        states[8001][year][:, 4] = 10.1
        states[8002][year][:, 2] = 2 * states[8002][year][:, 1] + 3
        states[8003][year][:, 0] = 0.7
        states[8004][year][:, 0] = states[8004][year][:, 1:] @ [1, 2, 3, 4, 5]
        states[8005][year] = states[8005][year][[[0], [0, 1, 2, 2], range(6)][year]]
        states[8006][year][:, 3] = np.arange(20) + 5 * year
        states[8007][year][:, 1] += 1e7
        states[8008][year][1:, 2] = 0
    return states


@pytest.fixture(scope="module")
def folder(messy, tmp_path_factory) -> str:
    tables = {name: read_table_rows(messy, name) for name in SCHEMAS}
    for state, yearly_data in make_degenerate_states().items():
        for fy, values in enumerate(yearly_data, 2020):
            lines = [
                [f"County {n}", *map(str, row), "1", str(10 + n), "1", "1", "1"]
                for n, row in enumerate(values)
            ]
            tables["report_plan"].append((state * 10_000 + fy, state, state, fy, 1, 1))
            tables["report_rows"] += make_report_rows(state * 10_000 + fy, lines)
    input_dir = tmp_path_factory.mktemp("regression")
    rows = tables.pop("report_rows")
    land(input_dir, **tables)
    for part in range(3):
        land(input_dir, report_rows=rows[part::3])
    return str(input_dir)


@pytest.fixture(scope="module")
def panel(folder) -> pd.DataFrame:
    return run_definition("clean_published_panel", folder)


@pytest.fixture(scope="module")
def fits(panel) -> dict:
    return brute_force.fit_by_state_year(panel)


@pytest.fixture(scope="module")
def sound(fits) -> dict:
    return {key: fit for key, fit in fits.items() if fit.sound}


def test_ols_matches_known_values_with_collinear_predictor(spark):
    rows = [
        (float(x), 2.0 * x, y) for x, y in enumerate([2.0, 4.0, 5.0, 4.0, 5.0, None], 1)
    ]
    model = LinearModel("y", ("x", "twice"))
    terms_df = model.coefficients(
        model.fit(spark.createDataFrame(rows, "x double, twice double, y double"), []),
        ["n"],
    )
    expected = [
        (5, "(Intercept)", 0, 2.2, 0.9381, 2.3452),
        (5, "x", 1, 0.6, 0.2828, 2.1213),
        (5, "twice", 2, *[None] * 3),
    ]
    assert_rows(terms_df, expected, tolerance=1e-4)


def test_fit_statistics(spark, folder, fits):
    expected = []
    for key, fit in fits.items():
        r2 = 1 - fit.rss / fit.tss if fit.tss else None
        adj_r2 = 1 - (1 - r2) * (fit.n - 1) / fit.df if fit.tss and fit.df else None
        sigma = np.sqrt(fit.rss / fit.df) if fit.df else None
        expected.append(
            (*key, fit.n, len(fit.kept), fit.df, r2, adj_r2, sigma, fit.sound)
        )
    assert_rows(models.regression_fit_stats(spark, folder), expected, TOLERANCE)


def test_custom_models_select_variables_and_rows_independently(spark, folder, panel):
    model_specs = [("size", "fc_pp", ["adm", "pci"]), ("usual", "rev_pp", PREDICTORS)]
    result_df = materialize(models.fit_chosen_models(spark, folder, model_specs))
    for name, *variables in model_specs:
        single_model_df = models.yearly_regression(spark, folder, None, *variables)
        assert_rows(
            result_df.where(result_df.model == name).select(single_model_df.columns),
            single_model_df,
            TOLERANCE,
        )

    expected = []
    for key, rows in (
        panel[panel.state_id < 8000]
        .dropna(subset=["fc_pp", "adm", "pci"])
        .groupby(GROUP_KEY)
    ):
        if (n := len(rows)) >= 10:
            design, response = (
                np.column_stack([np.ones(n), rows.adm, rows.pci]),
                rows.fc_pp.to_numpy(),
            )
            estimates = brute_force.solve(design, response)
            variance = np.sum((response - design @ estimates) ** 2) / (n - 3)
            std_errors = np.sqrt(variance) * np.linalg.norm(
                np.linalg.pinv(design), axis=1
            )
            expected += [
                (
                    *key,
                    j,
                    n,
                    estimates[j],
                    std_errors[j],
                    1 - variance / response.var(ddof=1),
                )
                for j in range(3)
            ]
    size_model_df = result_df.where("model = 'size' AND state_id < 8000 AND n >= 10")
    assert_rows(
        size_model_df.select(
            *GROUP_KEY, "term_order", "n", "estimate", "std_error", "adj_r2"
        ),
        expected,
        TOLERANCE,
    )
    assert expected


@pytest.mark.parametrize(
    "predictors", [["pci", "rainfall"], [], ["pci", "pci"], ["adm"]]
)
def test_rejects_invalid_model_spec(spark, folder, predictors):
    with pytest.raises(ValueError, match="measure"):
        models.fit_chosen_models(spark, folder, [("odd", "adm", predictors)])


def test_subset_rmse_matches_leave_one_out_cross_validation(spark, folder, sound):
    def compute_loocv_rmse(
        fit: LeastSquaresFit, subset: tuple[int, ...]
    ) -> float | None:
        design = np.column_stack(
            [np.ones(fit.n), (fit.design - fit.design.mean(axis=0))[:, subset]]
        )
        if (np.linalg.qr(design)[0] ** 2).sum(axis=1).max() > 0.999999:
            return None
        train_masks = [np.arange(fit.n) != i for i in range(fit.n)]
        predictions = [
            x @ brute_force.solve(design[mask], fit.response[mask])
            for x, mask in zip(design, train_masks)
        ]
        return np.sqrt(np.mean((fit.response - predictions) ** 2))

    expected = []
    for key, fit in sound.items():
        errors = {
            subset: compute_loocv_rmse(fit, subset)
            for size in range(1, 6)
            for subset in combinations(range(1, 6), size)
        }
        for subset, rmse in errors.items():
            names = ",".join(TERMS[j] for j in subset)
            expected.append(
                (
                    *key,
                    names,
                    len(subset),
                    fit.n,
                    rmse,
                    rmse == min(filter(None, errors.values())),
                )
            )
    assert any(row[5] is None for row in expected)
    assert_rows(models.select_capacity_predictors(spark, folder), expected, TOLERANCE)


def test_pupil_weighted_regression(spark, folder, panel):
    unweighted_fits = brute_force.fit_by_state_year(panel[panel.adm > 0])
    weighted_fits = {
        key: LeastSquaresFit(fit.rows, fit.rows.adm.to_numpy())
        for key, fit in unweighted_fits.items()
        if fit.sound
    }
    expected = [
        (*key, TERMS[j], fit.n, *fit.term(j))
        for key, fit in weighted_fits.items()
        for j in range(6)
    ]
    assert_rows(models.pupil_weighted_regression(spark, folder), expected, TOLERANCE)


def test_recompute_fiscal_capacity(spark, folder, panel, sound):
    groups = panel.dropna(subset=PREDICTORS).groupby(GROUP_KEY)
    rows = pd.concat(
        group.assign(fitted=sound[key].predict(group))
        for key, group in groups
        if key in sound
    )
    rows["total"] = rows.fitted * rows.adm
    rows["share"] = 100 * rows.total / rows.groupby("report_id").total.transform("sum")
    expected = rows[
        [
            *ROW_KEY,
            *GROUP_KEY,
            "county",
            "fc_pp",
            "fitted",
            "total",
            "fc_index",
            "share",
        ]
    ]
    assert_rows(models.recompute_fiscal_capacity(spark, folder), expected, TOLERANCE)


def test_cooks_distance_matches_leave_one_out_refits(spark, folder, sound):
    expected = []
    for fit in sound.values():
        fitted = fit.predict(fit.rows)
        for i, row_key in enumerate(
            fit.rows[[*ROW_KEY, *GROUP_KEY, "county"]].itertuples(index=False)
        ):
            leverage = fit.design[i] @ fit.pulls[:, i]
            distance = None
            if leverage <= 0.999999:
                loo_coefficients = brute_force.solve(
                    np.delete(fit.design, i, 0), np.delete(fit.response, i)
                )
                distance = np.sum((fitted - fit.design @ loo_coefficients) ** 2) / (
                    6 * fit.rss / fit.df
                )
            expected.append(
                (
                    *row_key,
                    fitted[i],
                    leverage,
                    distance,
                    distance is None or distance > 4 / fit.n,
                )
            )
    assert any(row[-2] is None for row in expected)
    assert_rows(models.regression_influence(spark, folder), expected, 1e-6)


def test_collinearity(spark, folder, sound):
    expected = []
    for key, fit in sound.items():
        correlations = np.corrcoef(fit.rows[[*PREDICTORS, "rev_pp"]].to_numpy().T)
        for j, term in enumerate(PREDICTORS):
            column = fit.design[:, j + 1]
            other_columns = np.delete(fit.design, j + 1, 1)
            vif = column.var() / np.var(
                column - other_columns @ brute_force.solve(other_columns, column)
            )
            expected.append(
                (
                    *key,
                    term,
                    vif,
                    np.abs(np.delete(correlations[j, :5], j)).max(),
                    correlations[j, 5],
                )
            )
    assert_rows(models.predictor_collinearity(spark, folder), expected, TOLERANCE)


def test_rounding_bounds_match_numerical_derivatives(spark, folder, sound):
    def estimate_coefficients(values: np.ndarray, means: np.ndarray) -> np.ndarray:
        design = np.column_stack([np.ones(len(values)), values[:, 1:] - means])
        beta = np.linalg.solve(design.T @ design, design.T @ values[:, 0])
        return np.array([beta[0] - beta[1:] @ means, *beta[1:]])

    rounding_errors = [0.5, 0.5, 0.5, 0.5, 0.00005, 0.00005]
    step = 1e-20
    expected = []
    for key, fit in sound.items():
        values, bounds = fit.rows[["rev_pp", *PREDICTORS]].to_numpy(), np.zeros(6)
        for i, j in np.ndindex(values.shape):
            perturbed = values.astype(complex)
            perturbed[i, j] += step * 1j
            bounds += (
                rounding_errors[j]
                * np.abs(
                    estimate_coefficients(perturbed, values[:, 1:].mean(axis=0)).imag
                )
                / step
            )
        expected += [
            (*key, *entry, abs(entry[1]) > entry[2])
            for entry in zip(TERMS, fit.coefficients, bounds)
        ]
    assert_rows(models.rounding_sensitivity(spark, folder), expected, TOLERANCE)


def test_backtest(spark, folder, fits, sound):
    expected = []
    for (state, fy), fit in fits.items():
        if prior_year_fit := sound.get((state, fy - 1)):
            errors = fit.response - prior_year_fit.predict(fit.rows)
            expected.append(
                (
                    state,
                    fy,
                    fit.n,
                    errors.mean(),
                    np.abs(errors).mean(),
                    np.sqrt(np.mean(errors**2)),
                )
            )
    assert_rows(models.next_year_backtest(spark, folder), expected, TOLERANCE)


def test_fixed_effects_match_dummy_variable_regression(spark, folder):
    expected = []
    for state, rows in drop_incomplete_rows(
        run_definition("dedupe_published_panel", folder)
    ).groupby("state_id"):
        if len(rows) >= 50:
            design = np.hstack(
                [pd.get_dummies(rows[name], dtype=float) for name in ("county", "fy")]
            )
            predictors = []
            for name in PREDICTORS:
                if brute_force.is_linearly_independent(
                    rows[name].to_numpy(), design, 1e-8
                ):
                    design = np.column_stack([design, rows[name] - rows[name].mean()])
                    predictors = [*predictors, name]
            slopes = dict(
                zip(
                    reversed(predictors),
                    reversed(brute_force.solve(design, rows.rev_pp.to_numpy())),
                )
            )
            expected += [
                (state, name, len(rows), slopes.get(name)) for name in PREDICTORS
            ]
    assert (8006, "pci", 60, None) in expected
    assert_rows(models.two_way_fixed_effects(spark, folder), expected, TOLERANCE)


def assert_huber_minimum(result_pdf: pd.DataFrame, fits: dict) -> None:
    assert Counter(zip(result_pdf.state_id, result_pdf.fy)) == Counter(
        key for key, fit in fits.items() if fit.n >= 20
    )
    for _, row in result_pdf.iterrows():
        fit = fits[row.state_id, row.fy]
        scale = 1.4826 * np.median(np.abs(fit.residuals))
        residuals = fit.response - fit.design @ row[
            ["intercept", *PREDICTORS]
        ].to_numpy(float)
        assert (row.n, row.scale) == pytest.approx((fit.n, scale))
        assert row.loss == pytest.approx(
            brute_force.huber_loss(residuals, 1.345 * scale)
        )
        assert row.loss == pytest.approx(
            brute_force.minimize_huber_loss(fit, 1.345 * scale), rel=1e-5
        )


def test_huber_fits_minimize_loss(spark, folder, sound):
    assert_huber_minimum(models.robust_regression(spark, folder).toPandas(), sound)


def test_huber_fits_minimize_loss_for_groups_split_across_tasks(spark, folder, sound):
    panel_df = materialize(StudyDataset(spark, folder).panel().where("state_id = 8006"))
    state_fits = {key: fit for key, fit in sound.items() if key[0] == 8006}
    assert_huber_minimum(huber_fits(panel_df, block_rows=10).toPandas(), state_fits)


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_unconverged_huber_fit_has_null_loss_for_any_block_size(
    spark, folder, monkeypatch, block_rows
):
    monkeypatch.setattr(robust, "MAX_STEPS", 1)
    monkeypatch.setattr(robust, "TUNING", 0.2)
    result_df = huber_fits(
        materialize(StudyDataset(spark, folder).panel().where("state_id = 8006")),
        block_rows,
    )
    assert_rows(
        result_df.selectExpr("loss", "intercept IS NOT NULL"), [(None, True)] * 3
    )


def test_bootstrap_standard_errors_approximate_sandwich_estimator(spark, medium):
    fits = brute_force.fit_by_state_year(
        run_definition("clean_published_panel", medium)
    )
    result_pdf = models.bootstrap_coefficients(spark, medium).toPandas()
    terms = [
        (fits[row.state_id, row.fy], TERMS.index(row.term))
        for row in result_pdf.itertuples()
    ]
    sandwich_se = np.array(
        [np.linalg.norm(fit.pulls[j] * fit.residuals) for fit, j in terms]
    )
    assert len(result_pdf) == 6 * sum(fit.sound for fit in fits.values())
    assert list(result_pdf.estimate) == pytest.approx(
        [fit.coefficients[j] for fit, j in terms]
    )
    z_low = (result_pdf.estimate - result_pdf.ci_low) / sandwich_se
    z_high = (result_pdf.ci_high - result_pdf.estimate) / sandwich_se
    assert (
        (result_pdf.boot_se / sandwich_se).between(0.85, 1.15)
        & z_low.between(1, 3)
        & z_high.between(1, 3)
    ).mean() >= 0.99


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, folder):
    panel_df = materialize(StudyDataset(spark, folder).panel())
    baseline = bootstrap_intervals(panel_df, seed=1).toArrow()
    assert_rows(
        bootstrap_intervals(panel_df.repartition(5), seed=1, block_rows=15),
        baseline,
        TOLERANCE,
    )
    assert not set(bootstrap_intervals(panel_df, seed=2).toPandas().boot_se) & set(
        baseline["boot_se"].to_pylist()
    )
