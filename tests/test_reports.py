"""Tests for report and reconciliation job behavior not covered by the SQL definitions."""

import csv
import json
from pathlib import Path

import numpy as np
import pytest

from rollbook.plans import files, reports
from rollbook.plans.steps.reports import data_dictionary
from rollbook.reports import pages
from rollbook.reports.panel import MEASURE_DESCRIPTIONS, MEASURES
from rollbook.sources.csv_export import CsvExport
from rollbook.sources.tables import OutputTables
from tests.building import county, land, make_report_rows
from tests.comparing import (
    assert_matches_definition,
    assert_rows,
    get_executed_plan,
    run_definition,
    session_settings,
)

COUNTY_KEY = ["state_id", "county_id"]
COUNTY_YEAR_KEY = [*COUNTY_KEY, "school_year"]
PLAN = [(1, 1, 10, 2020, 1, 1)]


def test_quarantines_wrong_width_rows_and_profiles_unparsed_cells(spark, tmp_path):
    rows = [
        *make_report_rows(1, [county("Alder", " (12)"), ["merged cells"]]),
        *make_report_rows(1, [["appendix"]], page=2),
    ]
    folder = land(tmp_path / "in", report_plan=PLAN, report_rows=rows)
    outputs = OutputTables(spark, tmp_path / "out")
    reports.clean_published_panel(spark, folder, outputs.folder)
    assert_rows(
        outputs.table("panel").quarantine(),
        [(1, 1, 2, 1, 2020, ["merged cells"], "wrong_width")],
    )

    reports.profile_unparsed_cells(spark, folder, outputs.folder)
    [cell] = outputs.table("unparsed_cells").read().collect()
    assert (cell.variable, cell.text) == ("adm", " (12)")
    assert json.loads(cell.location) == {"report_id": 1, "page": 1, "row_no": 1}


def test_csv_export_replaces_previous_export_and_is_sorted_across_files(
    spark, messy, tmp_path
):
    reports.export_panel_csv(
        spark,
        land(
            tmp_path / "in",
            report_plan=PLAN,
            report_rows=make_report_rows(1, [county("Old")]),
        ),
        tmp_path,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        reports.export_panel_csv(spark, messy, tmp_path)
    paths, records = (
        sorted(Path(CsvExport(spark, tmp_path / "panel_csv").folder).glob("*.csv")),
        [],
    )
    for path in paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    expected = run_definition("export_panel_csv", messy).sort_values("position")
    assert len(paths) > 1
    assert [int(record["position"]) for record in records] == list(expected.position)
    assert [record["county"] for record in records] == list(expected.county)
    assert [record["adm"] == "NA" for record in records] == list(expected.adm.isna())


def test_line_gap_and_min_fragments_are_configurable(spark, tmp_path):
    fragments = [
        (1, 1, 0.0, 5.0, 10.0, "a"),
        (1, 1, 9.0, 12.0, 14.0, "b"),
        (1, 1, 12.0, 15.0, 30.0, "c"),
    ]
    folder = land(tmp_path, report_fragments=fragments)
    assert_rows(
        files.assemble_page_tables(spark, folder, 4, 1),
        [(1, 1, 1, ["a", "b"]), (1, 1, 2, ["", "c"])],
    )
    assert_rows(
        files.assemble_page_tables(spark, folder, 4, 2), [(1, 1, 1, ["a", "b"])]
    )
    assert_rows(files.assemble_page_tables(spark, folder, 3, 2), [])


def test_planned_pages_are_parsed_or_quarantined(spark, tmp_path):
    title = [(50.0, 300.0, 20.0, "A title")]
    full_line = [(0.0, 14.0, 60.0, "Van"), (14.0, 30.0, 61.5, "Elm")]
    full_line += [(40.0 * n, 40.0 * n + 9, 60.0, str(n)) for n in range(1, 7)]
    sparse_line = [
        (40.0 * n + 5, 40.0 * n + 12, 80.0, text) for n, text in enumerate("ab defg")
    ]
    fragments = [
        (1, page, *fragment)
        for page in (1, 2)
        for fragment in title + full_line + sparse_line + sparse_line
    ] + [(1, 3, *title[0])]
    folder = land(
        tmp_path,
        report_plan=[(1, 1, 10, 2020, 2, 4), (2, 1, 10, 2021, 1, 1)],
        report_fragments=fragments,
    )

    result_df = files.planned_page_tables(spark, folder, folder)
    assert_rows(
        result_df,
        [(1, 2, 1, ["Van Elm", *"123456"]), (1, 2, 2, ["a", "b", "", *"defg"])],
    )
    assert_rows(
        OutputTables(spark, folder).table("planned_tables").quarantine(),
        [(1, 3, "no_table"), (1, 4, "no_table")],
    )


def test_small_page_is_assembled_with_one_shuffle(spark, tmp_path):
    upper_line = [
        (0.0, 5.0, 10.0, "b"),
        (0.0, 5.0, 10.0, "a"),
        (20.0, 25.0, 10.0, "c"),
        (40.0, 45.0, 10.0, "d"),
    ]
    lower_line = [
        (44.0, 50.0, 30.0, "g"),
        (40.0, 44.0, 31.0, "f"),
        (40.0, 42.0, 31.5, "e"),
    ]
    folder = land(
        tmp_path,
        report_fragments=[
            (1, 1, *fragment) for fragment in upper_line + lower_line + lower_line
        ],
    )
    result_df = files.assemble_page_tables(spark, folder, min_fragments=3)
    assert get_executed_plan(result_df).count("Exchange") == 1
    assert_rows(result_df, [(1, 1, 1, ["a b", "c", "d"]), (1, 1, 2, ["", "", "e f g"])])


@pytest.mark.parametrize("limit", [0, 200])
def test_pages_split_across_tasks_match_sql_definition(
    spark, messy, monkeypatch, limit
):
    monkeypatch.setattr(pages, "PAGE_FRAGMENTS", limit)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_matches_definition(
            files.assemble_page_tables(spark, messy), "assemble_page_tables", messy
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, messy):
    panel = run_definition("clean_published_panel", messy)
    result_rows = reports.approx_measure_quantiles(spark, messy).collect()
    assert (
        len(result_rows)
        == 7 * (panel.groupby("fy")[list(MEASURES)].count() > 0).sum().sum()
    )
    for fy, variable, percentile, n_values, value in result_rows:
        values = np.sort(panel[panel.fy == fy][variable].dropna())
        ranks = np.flatnonzero(values == value) + 1
        assert n_values == len(values)
        assert np.abs(ranks - percentile / 100 * n_values).min() <= 0.001 * n_values + 1


def test_data_dictionary_describes_every_variable(spark, messy):
    panel = run_definition("clean_published_panel", messy)
    expected = [
        (name, description, panel[name].count(), panel[name].min(), panel[name].max())
        for name, description in MEASURE_DESCRIPTIONS.items()
    ]
    assert_rows(data_dictionary(spark, messy), expected)
