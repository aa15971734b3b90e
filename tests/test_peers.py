"""Tests for partial pooling across states and county skylines (Pareto frontiers). Generated data is synthetic."""

import numpy as np
import pandas as pd
import pytest

from rollbook.models.capacity import MODEL
from rollbook.models.pooling import pooled_coefficients
from rollbook.operators import skyline, tiles
from rollbook.operators.least_squares import LinearModel
from rollbook.plans import models
from tests.building import copy_delivery, read_table_rows
from tests.comparing import assert_plan_scales, assert_rows, run_definition

PREDICTORS = list(MODEL.predictors)
TERMS = ["intercept", *PREDICTORS]


def design(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[PREDICTORS]])


def fit_least_squares(rows: pd.DataFrame) -> np.ndarray:
    """Return OLS coefficients, using 0 for any term that is collinear with earlier terms."""
    scale = np.maximum(np.abs(design(rows)).max(axis=0), 1e-9)
    x = design(rows) / scale
    independent = []
    coefficients = np.zeros(len(TERMS))
    for term in range(len(TERMS)):
        independent += [term] * int(
            np.linalg.matrix_rank(x[:, [*independent, term]], 1e-7) > len(independent)
        )
    coefficients[independent] = np.linalg.lstsq(x[:, independent], rows.rev_pp)[0]
    return coefficients / scale


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_partial_pooling_outperforms_unpooled_and_fully_pooled_fits_on_held_out_rows(
    spark, data_dir, scale
):
    panel = run_definition("clean_published_panel", data_dir / scale).dropna(
        subset=list(MODEL.variables)
    )
    training = panel[panel.row_no % 5 != 0]
    actual = (
        models.partially_pooled_models(spark, str(data_dir / scale))
        .toPandas()
        .set_index(["run", "state_id", "fy"])
    )
    assert np.isfinite(actual).all(axis=None)
    for run, rows in (("full", panel), ("test", training)):
        assert (
            actual.loc[run].n.to_dict()
            == rows.groupby(["state_id", "fy"]).size().to_dict()
        )

    unpooled = {
        key: fit_least_squares(rows)
        for key, rows in training.groupby(["state_id", "fy"])
    }
    fully_pooled = {fy: fit_least_squares(rows) for fy, rows in training.groupby("fy")}
    partially_pooled = dict(
        zip(actual.loc["test"].index, actual.loc["test"][TERMS].to_numpy())
    )
    errors = []
    for key, rows in panel[panel.row_no % 5 == 0].groupby(["state_id", "fy"]):
        if key in unpooled:
            predictions = design(rows) @ np.column_stack(
                [partially_pooled[key], unpooled[key], fully_pooled[key[1]]]
            )
            errors.extend(np.abs(predictions - rows[["rev_pp"]].to_numpy()))
    model_mae, *baseline_maes = np.mean(errors, axis=0)
    assert len(errors) >= 500 and model_mae <= 0.85 * min(baseline_maes)


def test_held_out_rows_and_other_years_do_not_leak_into_test_coefficients(
    spark, messy, tmp_path
):
    other_year_reports = {
        report_id
        for report_id, _, _, fy, *_ in read_table_rows(messy, "report_plan")
        if fy != 2020
    }
    masked_rows = [
        (
            report_id,
            page,
            row_no,
            [*cells[:1], "1", *cells[2:]] if is_masked else cells,
            landed_at,
        )
        for report_id, page, row_no, cells, landed_at in read_table_rows(
            messy, "report_rows"
        )
        for is_masked in [
            row_no % 5 == 0 or report_id in other_year_reports and row_no % 2
        ]
    ]
    input_dirs = messy, copy_delivery(messy, tmp_path, report_rows=masked_rows)
    assert_rows(
        *(
            models.partially_pooled_models(spark, path).where(
                "run = 'test' AND fy = 2020"
            )
            for path in input_dirs
        )
    )


def test_large_groups_keep_their_slope_and_small_groups_shrink_to_pool_mean(spark):
    rng = np.random.default_rng(0)
    slopes = rng.normal(2, 0.5, 30).tolist()
    rows = [
        (0, g, x, 7, 1 + slope * x + rng.normal(0, 0.1))
        for g, slope in enumerate(slopes)
        for x in range(-50, 51)
    ]
    rows += [(0, 99, 0, 7, 1.0), (0, 98, None, 7, 1.0), (1, 0, 3, 4, 5.0)]
    df = spark.createDataFrame(rows, "pool int, grp int, x int, constant int, y double")
    actual_df = pooled_coefficients(
        df, LinearModel("y", ("x", "constant")), ["pool"], ["grp"]
    )
    expected = [(0, g, 101, 1.0, slope, 0.0) for g, slope in enumerate(slopes)]
    assert_rows(
        actual_df,
        [*expected, (0, 99, 1, 1.0, np.mean(slopes), 0.0), (1, 0, 1, 5.0, 0.0, 0.0)],
        tolerance=0.04,
    )


def test_skyline_matches_brute_force_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 50)
    monkeypatch.setattr(skyline, "TILE_ROWS", 50)
    rng = np.random.default_rng(0)
    groups = {
        "independent": rng.lognormal(size=(3000, 3)),
        "opposed": rng.dirichlet([1, 1, 1], 600) * rng.uniform(0.95, 1, (600, 1)),
        "tied": rng.integers(-2, 1, size=(500, 3)).astype(float),
        "alone": np.ones((1, 3)),
    }
    expected = [
        (name, *point.tolist())
        for name, points in groups.items()
        for point in points
        if not ((points >= point).all(axis=1) & (points > point).any(axis=1)).any()
    ]
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    rows += [("alone", None, 9.0, 9.0), ("alone", np.nan, 9.0, 9.0)]
    actual_df = skyline.skyline(
        spark.createDataFrame(rows, "name string, a double, b double, c double"),
        ["name"],
        "abc",
    )
    assert_plan_scales(actual_df)
    assert_rows(actual_df, expected)


def test_skyline_skips_tiled_join_for_small_or_pruned_groups(spark, monkeypatch):
    monkeypatch.setattr(skyline, "TILE_ROWS", 50)
    monkeypatch.setattr(skyline, "join_tiles", None)
    rows = [("chain", float(n), float(n)) for n in range(500)] + [
        ("few", float(n), float(-n)) for n in range(50)
    ]
    rows += [("zeros", 0.0, 1.0), ("zeros", -0.0, 2.0)]
    actual_df = skyline.skyline(
        spark.createDataFrame(rows, "name string, a double, b double"), ["name"], "ab"
    )
    assert_rows(actual_df, [*rows[499:550], rows[-1]])
