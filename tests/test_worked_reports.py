"""Test the report and reconciliation jobs and their steps on small synthetic datasets against hand-computed results."""

import math

import pytest

from rollbook.plans import reports
from rollbook.plans.steps import membership
from rollbook.plans.steps import reports as steps
from rollbook.reports.panel import MEASURES
from tests.building import (
    county,
    make_district_cells,
    land,
    make_report_rows,
    make_sheet_rows,
)
from tests.comparing import assert_rows


def line(name: str, **figures: object) -> list[str | None]:
    return [
        name,
        *(
            str(figures[measure]) if measure in figures else None
            for measure in MEASURES
        ),
    ]


@pytest.fixture(scope="module")
def summarised(tmp_path_factory) -> str:
    """Create a report with three counties and summary rows on page 2, and no extracted rows for page 3."""
    shared_measures = {"fc_pp": 2, "adm": 100}
    table_rows = [
        line("County Area"),
        line(
            "Ash",
            rev_pp="$10",
            prop_pp=1,
            pci=4,
            adm_pop_ratio_pct="10%",
            tot_fc=252,
            fc_index=25.2,
            **shared_measures,
        ),
        line(
            "Birch",
            rev_pp=20,
            prop_pp=2,
            pci=7,
            adm_pop_ratio_pct=50,
            tot_fc=253,
            fc_index=25.3001,
            **shared_measures,
        ),
        line(
            "Cedar",
            rev_pp=60,
            prop_pp="n/a",
            fc_pp=2.5,
            adm=200,
            tot_fc=495,
            fc_index=49.5002,
        ),
        line("Statewide", rev_pp=35, prop_pp=1.5007, pci=4.5, fc_pp=2.167, adm=400),
        line("Min", rev_pp=10),
        line("Max", rev_pp="6 1"),
        ["a footnote"],
    ]
    plan = [(1, 1, 10, 2020, 2, 3), (2, 1, 10, 2021, 3, 1), (3, 1, 10, 2022, 1, 1)]
    rows = (
        make_report_rows(1, table_rows, page=2)
        + make_report_rows(1, [line("Cover")])
        + make_report_rows(3, [line("")])
        + make_report_rows(99, [["unplanned"]])
    )
    fragments = [
        (1, page, 10.0 * n, 10.0 * n + 5, 50.0, "x")
        for page in (3, 4)
        for n in range(6)
    ]
    return land(
        tmp_path_factory.mktemp("summarised"),
        report_plan=plan,
        report_rows=rows,
        report_fragments=fragments,
    )


@pytest.fixture(scope="module")
def indexed(tmp_path_factory) -> str:
    """Create index reports for three fiscal years, including duplicate county rows."""
    rows_by_fy = {
        2017: [
            line(name, fc_index=index)
            for name, index in {"Ash": 40, "ASH": 1, "Birch": 40, "Cedar": 20}.items()
        ],
        2018: [
            line("Ash", prior_fy_fc_index_pct=40),
            line("Birch", prior_fy_fc_index_pct=40.1),
            *[line("Cedar")] * 2,
        ],
        2026: [
            line("Ash", fc_index=30, adm=7, prior_fy_fc_index_pct=40),
            line("Cedar", fc_index=70.00004),
        ],
    }
    plan = [(3000 - fy, 1, 10, fy, 1, 1) for fy in rows_by_fy]
    rows = [
        row for fy in rows_by_fy for row in make_report_rows(3000 - fy, rows_by_fy[fy])
    ]
    return land(tmp_path_factory.mktemp("indexed"), report_plan=plan, report_rows=rows)


@pytest.fixture(scope="module")
def compared(tmp_path_factory) -> str:
    """Create counties with a constant enrollment of 100 whose published 2016-2019 values differ by known deltas."""
    deltas = {
        "Ash": [5, 6, 4, -4],
        "Birch": [-5, -6, -4, 0],
        "Cedar": [-100, None, -1, -1],
    }
    district_rows = [
        make_district_cells(f"{n}0", f"{name} County", 100)
        for n, name in enumerate(deltas, 1)
    ]
    rows_by_fy = {
        2015: [county("Ash", 9)],
        2020: [county("Ash", 100), county("Ash*", 100)],
    }
    for i, fy in enumerate(range(2016, 2020)):
        rows_by_fy[fy] = [
            county(name, 100 + deltas[name][i])
            for name in deltas
            if deltas[name][i] is not None
        ]
    rows_by_fy[2017].append(county("Ash", 98))
    return land(
        tmp_path_factory.mktemp("compared"),
        sheet_rows=[
            row
            for year in range(2012, 2018)
            for row in make_sheet_rows(year, district_rows)
        ],
        report_plan=[(fy, 1, 10, fy, 1, 1) for fy in rows_by_fy],
        report_rows=[
            row for fy in rows_by_fy for row in make_report_rows(fy, rows_by_fy[fy])
        ],
    )


LABELS = ["Ash", "Birch", "Cedar", "Statewide", "Min", "Max", "Cover"]


def test_model_requires_at_least_seven_complete_rows(spark, tmp_path):
    rows = [
        row for n in (6, 7) for row in make_report_rows(n, [["Ash", *"1" * 11]] * n)
    ]
    landing_dir = land(
        tmp_path,
        report_plan=[(n, 1, 10, 2010 + n, 1, 1) for n in (6, 7)],
        report_rows=rows,
    )
    assert_rows(
        reports.fiscal_year_coverage(spark, landing_dir),
        [(1, 2016, 6, 1, 6, False), (1, 2017, 7, 1, 7, True)],
    )


def test_panel_of_year_filters_by_fiscal_year_and_planned_pages(spark, tmp_path):
    plan = [(1, 1, 10, 2020, 1, 1), (2, 1, 10, 2021, 2, 3), (3, 2, 20, 2021, 1, 1)]
    rows = [
        *make_report_rows(1, [county("Ash", 10)]),
        *make_report_rows(2, [county("Cover", 1)], page=1),
        *make_report_rows(2, [county("County Area"), county("Ash", 11)], page=2),
        *make_report_rows(
            2, [county("Birch", "1,200"), county("Statewide", 1211)], page=3
        ),
        *make_report_rows(2, [county("Appendix", 2)], page=4),
        *make_report_rows(3, [county("Ash", "n/a")]),
        *make_report_rows(4, [county("Unplanned", 3)]),
    ]
    landing_dir = land(tmp_path, report_plan=plan, report_rows=rows)
    expected_by_fy = {
        2019: [],
        2020: [(1, 1, 1, 1, 2020, "Ash", 10.0)],
        2021: [
            (2, 2, 2, 1, 2021, "Ash", 11.0),
            (2, 3, 1, 1, 2021, "Birch", 1200.0),
            (3, 1, 1, 2, 2021, "Ash", None),
        ],
    }
    for fy, expected in expected_by_fy.items():
        result_df = steps.panel_of_year(spark, landing_dir, fy)
        assert_rows(
            result_df.select(
                "report_id", "page", "row_no", "state_id", "fy", "county", "adm"
            ),
            expected,
        )
