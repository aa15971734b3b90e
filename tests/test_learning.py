"""Tests for the modeling jobs, covering held-out accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest

from rollbook.enrollment.cleaning import MEASURES
from rollbook.enrollment.forecast import forecast_one_year_ahead
from rollbook.enrollment.linking import propose_ids
from rollbook.models.alternative import held_out_predictions
from rollbook.models.peers import peer_clusters
from rollbook.plans import enrollment, models
from tests.brute_force import PREDICTORS, LeastSquaresFit, drop_incomplete_rows
from tests.comparing import assert_rows, run_definition

SHEET_ROW_KEY = ["office_id", "school_year", "row_no"]


def test_forecasts_outperform_naive_baseline(spark, medium):
    forecasts = enrollment.forecast_county_adm(spark, medium).toPandas()
    totals = run_definition("known_county_totals", medium)[
        ["state_id", "county_id", "school_year", "adm"]
    ]
    lagged = totals[totals.school_year >= totals.school_year.max() - 1].eval(
        "school_year = school_year + 1"
    )
    assert_rows(
        forecasts.drop(columns="forecast_adm"),
        lagged.merge(totals, "left", ["state_id", "county_id", "school_year"]),
    )
    assert forecasts.forecast_adm.between(0, 1e9).all()
    naive_error = (forecasts.previous_adm - forecasts.actual_adm).abs().median()
    assert (
        forecasts.forecast_adm - forecasts.actual_adm
    ).abs().median() <= 0.8 * naive_error


def test_forecasts_handle_irregular_histories_without_target_leakage(spark):
    histories = {
        "steady": {2020: 100.0, 2022: 121.0, 2023: 133.1, 2024: 5.0},
        "misprint": {2019: 100.0, 2020: 100.0, 2021: 100.0, 2022: 100.0, 2023: 1000.0},
        "new": {2023: 40.0},
        "closed": {2022: 0.0, 2023: -3.0},
        "gone": {2015: 9.0},
    }
    rows = [
        (1, name, year, adm)
        for name, adm_by_year in histories.items()
        for year, adm in adm_by_year.items()
    ]
    actual_df = forecast_one_year_ahead(
        spark.createDataFrame(
            rows, "state_id long, county_id string, school_year int, adm double"
        )
    )
    expected = [("steady", 146.41), ("misprint", 100), ("new", 40), ("closed", 0)]
    assert_rows(
        actual_df.where("school_year = 2024").select("county_id", "forecast_adm"),
        expected,
    )


def test_alternative_model_outperforms_linear_baseline_without_target_leakage(
    spark, medium
):
    counties = drop_incomplete_rows(run_definition("dedupe_published_panel", medium))
    is_test = counties.fy >= sorted(set(counties.fy))[-2]
    actual = models.alternative_capacity_model(spark, medium).toPandas()
    test = counties[is_test]
    baseline = test[["state_id", "county", "fy", "rev_pp"]].assign(
        linear=LeastSquaresFit(counties[~is_test]).predict(test)
    )
    assert_rows(actual.drop(columns="model_prediction"), baseline)
    baseline_mae = (actual.linear_prediction - actual.rev_pp).abs().mean()
    assert (actual.model_prediction - actual.rev_pp).abs().mean() <= 0.7 * baseline_mae

    masked_df = held_out_predictions(
        spark.createDataFrame(counties.assign(rev_pp=counties.rev_pp.mask(is_test, 0)))
    )
    assert_rows(masked_df.drop("rev_pp"), actual.drop(columns="rev_pp"))


def make_counties_df(spark, rows: list[tuple]):
    """Build a DataFrame from (state_id, county, fy, rev_pp) rows, copying ``rev_pp`` into every predictor."""
    df = spark.createDataFrame(
        rows, "state_id long, county string, fy int, rev_pp double"
    )
    return df.selectExpr("*", *(f"rev_pp AS {name}" for name in PREDICTORS))


def test_predictions_with_one_or_zero_training_rows(spark):
    test_rows = [(1, "a", 2021, 7.0), (2, "b", 2022, -9.0)]
    actual_df = held_out_predictions(
        make_counties_df(spark, [(1, "a", 2020, 5.0), *test_rows])
    )
    assert_rows(actual_df, [(*row, 5.0, 5.0) for row in test_rows])
    assert_rows(held_out_predictions(make_counties_df(spark, test_rows)), [])


def test_peer_clusters_are_compact_and_stable(spark, medium):
    counties = (
        run_definition("dedupe_published_panel", medium)
        .query("fy == fy.max()")
        .dropna(subset=PREDICTORS)
    )
    actual = models.peer_county_clusters(spark, medium).toPandas()
    rows = counties.merge(actual, validate="1:1").sort_values("prop_pp")
    assert (
        len(rows) == len(counties) == len(actual) and rows.cluster.between(0, 7).all()
    )

    points = (rows[PREDICTORS] - rows[PREDICTORS].mean()) / rows[PREDICTORS].std(ddof=0)
    assigned_dist = np.linalg.norm(
        points - points.groupby(rows.cluster).transform("mean"), axis=1
    )
    nearest_dist = np.min(
        [
            np.linalg.norm(points - centroid, axis=1)
            for centroid in points.groupby(rows.cluster).mean().values
        ],
        0,
    )
    baseline_inertia = sum(
        ((part - part.mean(axis=0)) ** 2).sum()
        for part in np.array_split(points.to_numpy(), 8)
    )
    assert list(rows.distance) == pytest.approx(list(assigned_dist))
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.97
    assert (assigned_dist**2).sum() <= 0.7 * baseline_inertia


def test_identical_counties_form_one_cluster(spark):
    rows = [(1, name, 2026, 0.1) for name in "abc"]
    assert_rows(
        peer_clusters(make_counties_df(spark, [*rows, (1, "d", 2026, None)])),
        [(*row[:3], 0, 0.0) for row in rows],
    )


def test_links_most_renamed_districts_to_their_true_id(spark, medium):
    rows = run_definition("clean_enrollment", medium)
    labeled = rows.dropna(subset="district_id")
    held_out_years = sorted(set(rows.school_year))[-3:]
    training = labeled[~labeled.school_year.isin(held_out_years)]

    def exists_in(column: str, reference: pd.DataFrame) -> np.ndarray:
        return rows.set_index(["state_id", column]).index.isin(
            reference.set_index(["state_id", column]).index
        )

    is_test = (
        rows.school_year.isin(held_out_years)
        & exists_in("district_id", training)
        & ~exists_in("name", training)
    )
    rows_to_link = rows.assign(role=np.where(is_test, "test", "unresolved"))[
        is_test | ~exists_in("name", labeled)
    ]
    actual = enrollment.link_unresolved_districts(spark, medium).toPandas()
    expected = rows_to_link.dropna(subset="adm_tot")[
        [*SHEET_ROW_KEY, "state_id", "name", "role", "district_id"]
    ]
    assert_rows(actual.drop(columns=["proposed_id", "confidence"]), expected)

    proposals = actual.dropna(subset="proposed_id")
    assert set(zip(proposals.state_id, proposals.proposed_id)) <= set(
        zip(training.state_id, training.district_id)
    )
    assert actual.confidence.between(0, 1).all()
    assert actual.query("role == 'test'").eval("proposed_id == true_id").mean() >= 0.85


def test_linking_uses_name_and_cohort_similarity_without_leaking_held_out_ids(spark):
    cohorts = [50.0, 60, 45, 70, 72, 40, 55, 65, 48, 80, 52, 58, 61, 47, 66, 53]

    def make_row(
        year: int, row_no: int, district_id: str | None, name: str, grades: list
    ) -> tuple:
        grades = [None if n is None else float(n) for n in grades]
        return (
            10,
            year,
            row_no,
            1,
            district_id,
            name,
            *grades,
            None,
            sum(filter(None, grades), 0.0),
        )

    rows = [
        make_row(2020, 6, "010", "alder county", [900] * 13),
        make_row(2020, 7, "011", "birch city", cohorts[3:]),
        make_row(2021, 6, "011", "aldre county", [900] * 13),
        make_row(2022, 6, "011", "new dawn academy", cohorts[1:14]),
        make_row(2023, 6, None, "alder co.", [None] * 13),
        make_row(2023, 7, None, "nothing like it", [3] * 13),
    ]
    id_schema = "office_id long, school_year int, row_no int, state_id long, district_id string, name string"
    actual_df = propose_ids(
        spark.createDataFrame(
            rows, ", ".join([id_schema, *(f"{name} double" for name in MEASURES)])
        )
    )
    expected = {
        "aldre county": "010",
        "new dawn academy": "011",
        "alder co.": "010",
        "nothing like it": None,
    }
    assert_rows(actual_df.select("name", "proposed_id"), expected.items())
