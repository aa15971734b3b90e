"""Test change-point detection, interval merging and index change attribution. All data is synthetic."""

import itertools
import math

import numpy as np
import pytest

from rollbook.models.attribution import FACTORS, INPUT_MEASURES
from rollbook.models.capacity import MODEL
from rollbook.operators.intervals import merge_intervals
from rollbook.operators.segmentation import fit_linear_segments
from rollbook.plans import enrollment, models
from tests.building import county, make_district_cells, land, make_sheet_rows
from tests.comparing import assert_plan_scales, assert_rows, run_definition


def test_detects_change_points_for_merger_and_trend_change(spark, tmp_path):
    series = {
        "010": [100, 100, 100, 100, 200, 200, 200],
        "020": [100, 100, 0, 100, 1000, 2000, 4000],
        "030": [50, None, 0.5, None, None, None, 50],
        "041": [7] * 7,
    }
    rows = [
        make_sheet_rows(
            2012 + n,
            [
                make_district_cells(key, key, values[n])
                for key, values in series.items()
            ],
        )
        for n in range(7)
    ]
    assert_rows(
        enrollment.membership_breaks(spark, land(tmp_path, sheet_rows=sum(rows, []))),
        [
            (1, "01", 1, 2012, 2015, 4, 100.0, 100.0),
            (1, "01", 2, 2016, 2018, 3, 200.0, 200.0),
            (1, "02", 1, 2012, 2015, 3, 100.0, 100.0),
            (1, "02", 2, 2016, 2018, 3, 1000.0, 4000.0),
        ],
    )


def test_tie_break_prefers_fewer_segments_then_earlier_change_point(spark):
    series = {
        "straight": [0.1 * n for n in range(9)],
        "corner": [3.0, 2.0, 1.0, 0.0, 1.0, 2.0, 3.0],
    }
    rows = [(key, x, y) for key, values in series.items() for x, y in enumerate(values)]
    actual = fit_linear_segments(
        spark.createDataFrame(rows, ["k", "a", "b"]),
        ["k"],
        "a",
        "b",
        penalty=0,
        min_rows=3,
    )
    assert_rows(
        actual.select("k", "first_x", "last_x"),
        [("straight", 0, 8), ("corner", 0, 2), ("corner", 3, 6)],
    )


def test_merges_touching_and_nested_intervals(spark):
    intervals_df = spark.createDataFrame(
        [(1, 0, 9), (1, 2, 3), (1, 9, 12), (1, 13, 14), (2, 5, 6)],
        ["key", "since", "until"],
    )
    assert_rows(
        merge_intervals(intervals_df, ["key"]), [(1, 0, 12), (1, 13, 14), (2, 5, 6)]
    )


def test_index_change_attribution_matches_brute_force_shapley_values(spark, messy):
    result_df = models.explain_index_change(spark, messy)
    assert_plan_scales(result_df)
    actual = result_df.toPandas()
    effects = actual[[f"by_{factor}" for factor in FACTORS]]
    assert np.allclose(
        effects.sum(axis=1), actual.index_after - actual.index_before, rtol=0, atol=1e-9
    )
    assert np.allclose(
        effects.groupby([actual.state_id, actual.fy]).sum(), 0, atol=1e-9
    )

    valid_fit_keys = {
        (row.state_id, row.fy)
        for row in models.regression_fit_stats(spark, messy).collect()
        if row.sound
    }
    estimates = (
        models.yearly_regression(spark, messy)
        .toPandas()
        .sort_values("term_order")
        .groupby(["state_id", "fy"])
    )
    panel = (
        run_definition("dedupe_published_panel", messy)
        .dropna(subset=list(MODEL.predictors))
        .query("adm > 0")
    )
    measures = {
        key: rows.set_index("county")[list(INPUT_MEASURES)]
        for key, rows in panel.groupby(["state_id", "fy"])
    }
    permutations = np.array(list(itertools.permutations(range(len(FACTORS)))))
    coalition_masks = np.cumsum(2**permutations, axis=1)

    expected = []
    for state, fy in (
        key for key in valid_fit_keys if (key[0], key[1] - 1) in valid_fit_keys
    ):
        year_keys = [(state, fy - 1), (state, fy)]
        before, after = measures[year_keys[0]].align(
            measures[year_keys[1]], join="inner"
        )
        yearly_coefs = [
            estimates.get_group(year_key).estimate.to_numpy() for year_key in year_keys
        ]
        index_values = []
        for bits in itertools.product([0, 1], repeat=len(FACTORS)):
            values = np.where(bits[:0:-1], after, before)
            coefs = yearly_coefs[bits[0]]
            capacity = (coefs[0] + values[:, :-1] @ coefs[1:]) * values[:, -1]
            index_values.append(100 * capacity / math.fsum(capacity))
        marginal_effects = (
            np.array(index_values)[coalition_masks]
            - np.array(index_values)[coalition_masks - 2**permutations]
        )
        shapley_values = [
            marginal_effects[permutations == factor].mean(axis=0)
            for factor in range(len(FACTORS))
        ]
        expected += [
            (state, name, fy, *rest)
            for name, *rest in zip(
                before.index, index_values[0], index_values[-1], *shapley_values
            )
        ]
    assert expected
    assert_rows(actual, expected, tolerance=1e-7)
