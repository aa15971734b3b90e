"""Test the enrollment pipeline, from sheets to discrepancies, against hand-computed results for a small state."""

import math

import pytest

from rollbook.enrollment.audits import estimate_churn
from rollbook.enrollment.identity import AmbiguousNameError, backfill_ids
from rollbook.plans import enrollment
from rollbook.plans.study import StudyDataset
from rollbook.sources.tables import OutputTables
from tests.building import (
    county,
    make_district_cells,
    land,
    make_report_rows,
    make_sheet_rows,
)
from tests.comparing import assert_rows, run_definition

SHEETS = {
    2012: [
        make_district_cells(None, "Alder County", 100),
        make_district_cells(None, "Birch City", 10),
        make_district_cells(None, "Dogwood County", 8000),
        make_district_cells(None, "Spruce County", 5000),
        make_district_cells(None, "Orphan Academy", 7),
        make_district_cells(None, "Grand Total", 13117),
    ],
    2013: [
        make_district_cells("10", "ALDER COUNTY", 110),
        make_district_cells("11", "Birch City", "n/a"),
        make_district_cells("20", "Cedar County", "n/a"),
        make_district_cells("150", "Dogwood County", 8100),
        make_district_cells("660", "Spruce County", 5100),
        make_district_cells("975", "State Academy", 400),
        make_district_cells("999", None, 5),
        ["a row", "cut short"],
    ],
    2014: [
        make_district_cells("10", "Alder County", 120),
        make_district_cells("11", "Birch City", 15.5),
        make_district_cells("20", "Cedar County", 30),
        make_district_cells("150", "Dogwood County", 8200),
        make_district_cells("662", "Spruce County", 5200),
        make_district_cells("975", "State Academy", 500),
    ],
    2015: [make_district_cells("20", "Cedar County", 60)],
    2019: [make_district_cells("150", "Dogwood County", 8300)],
}


@pytest.fixture(scope="module")
def state(tmp_path_factory) -> str:
    return land(
        tmp_path_factory.mktemp("state"),
        sheet_rows=[
            row for year, rows in SHEETS.items() for row in make_sheet_rows(year, rows)
        ],
        key_rules=[
            (1, 1, "district_id", "spruce county", "662"),
            (2, 1, "crosswalk", "spruce county", "660"),
            (3, 1, "county_id", "975", "66"),
        ],
        pupil_transfers=[
            (n, 1, year, "662", "150", 100.0 * n)
            for n, year in enumerate([2013, 2014, 2019], 1)
        ],
        pupil_adjustments=[
            (1, 1, 1, 2, "150", 2019, 9.0),
            (2, 1, 1, 1, "150", 2019, 40.0),
            (3, 1, 2, 1, "150", 2019, 20.0),
        ],
        report_plan=[(1, 1, 10, 2015, 1, 1), (2, 1, 10, 2016, 1, 1)],
        report_rows=[
            *make_report_rows(1, [county("Alder", 110)]),
            *make_report_rows(
                2,
                [
                    county("Alder", 118),
                    county("Dogwood", "8,250"),
                    county("Spruce", 0),
                    county("Nowhere", 1),
                ],
            ),
        ],
    )


def test_three_year_averages(spark, state):
    expected = {
        "01": {2012: None, 2013: None, 2014: (110 + 110 + 135.5) / 3},
        "02": {2013: None, 2014: None, 2015: (0 + 30 + 60) / 3},
        "15": {
            2012: None,
            2013: None,
            2014: (8000 + 8200 + 8400) / 3,
            2019: (8200 + 8400 + 8660) / 3,
        },
        "66": {2012: None, 2013: None, 2014: (5000 + 5400 + 5500) / 3},
    }
    rows = [
        (1, county_id, year, mean, year + 2)
        for county_id, means in expected.items()
        for year, mean in means.items()
    ]
    assert_rows(enrollment.county_rolling_adm(spark, state), rows)


def test_rerun_with_different_parameters_overwrites_table(spark, state, tmp_path):
    enrollment.county_rolling_adm(spark, state, str(tmp_path))
    enrollment.county_rolling_adm(
        spark, state, str(tmp_path), window_rows=2, year_shift=0
    )
    output_df = OutputTables(spark, tmp_path).table("county_adm").read()
    assert_rows(
        output_df.filter("county_id = '02'").select("fy", "adm_calculated"),
        [(2013, None), (2014, 15), (2015, 45)],
    )
    assert (tmp_path / "county_adm" / "_versions" / "commit=2" / "fy=2013").is_dir()


def test_rows_of_unknown_width_are_quarantined(spark, state, tmp_path):
    assert enrollment.clean_enrollment(spark, state, str(tmp_path)).count() == 19
    quarantine_df = OutputTables(spark, tmp_path).table("districts").quarantine()
    assert_rows(
        quarantine_df, [(10, 2013, 13, 1, ["a row", "cut short"], "unknown_width")]
    )


def test_backfill_raises_on_ambiguous_name_in_error_mode(spark, state, tmp_path):
    assert (
        backfill_ids(
            StudyDataset(spark, state).districts(), on_ambiguous="error"
        ).count()
        == 19
    )
    ambiguous_rows = make_sheet_rows(
        2020,
        [
            make_district_cells("10", "Twin", 1),
            make_district_cells("20", "Twin", 2),
            make_district_cells(None, "Twin", 3),
        ],
    )
    with pytest.raises(AmbiguousNameError, match="twin"):
        backfill_ids(
            StudyDataset(spark, land(tmp_path, sheet_rows=ambiguous_rows)).districts(),
            on_ambiguous="error",
        )


def test_approx_distinct_counts_are_within_tolerance(spark, medium):
    enrollment_df = run_definition("clean_enrollment", medium)
    expected = []
    for year, year_df in enrollment_df.groupby("school_year"):
        subsets = (year_df, enrollment_df[enrollment_df.school_year <= year])
        counts = [
            len(subset[["state_id", key]].dropna().drop_duplicates())
            for subset in subsets
            for key in ("district_id", "name")
        ]
        expected.append(
            (year, len(year_df), *(pytest.approx(count, rel=0.03) for count in counts))
        )
    assert (
        sorted(
            map(tuple, enrollment.approx_distinct_districts(spark, medium).collect())
        )
        == expected
    )


def test_distinct_id_count_is_zero_for_year_without_ids(spark, state):
    actual = enrollment.approx_distinct_districts(spark, state).drop(
        "n_rows", "names_in_year", "names_to_date"
    )
    assert_rows(
        actual, [(2012, 1, 1), (2013, 6, 6), (2014, 6, 6), (2015, 1, 6), (2019, 1, 6)]
    )
    churn_before_key_rules = estimate_churn(
        StudyDataset(spark, state).printed_districts()
    )
    assert_rows(
        churn_before_key_rules.filter("school_year = 2012"), [(2012, 5, 0, 5, 0, 5)]
    )
