"""Test that end-to-end jobs on raw inputs match the reference definitions applied to the decoded rows."""

import re
from collections import defaultdict

import pandas as pd
import pytest

from rollbook.plans import end_to_end, files
from rollbook.sources.inputs import InputError
from rollbook.sources.tables import OutputTables
from tests import brute_force
from tests.building import LANDED_AT, copy_delivery, land, read_table_rows
from tests.comparing import (
    assert_matches_definition,
    assert_rows,
    run_definition,
    collect_rows,
)
from tests.stopping import stopped_before_commit_of


@pytest.fixture(scope="module")
def archived_rows(spark, messy) -> list[tuple]:
    """Return archived rows in the ``sheet_rows`` schema for each office and year with exactly one enrollment workbook."""
    archive_members = defaultdict(set)
    for _, state, office, year, _, content in read_table_rows(messy, "zip_archives"):
        archive_members[state, office, year] |= {
            name for name, _ in brute_force.unpack_archive(content) or []
        }
    state_by_workbook = {}
    for (state, office, year), names in archive_members.items():
        dir_pattern = "[^/]*/" if any("/" in name for name in names) else ""
        candidates = [
            name
            for name in names
            if re.fullmatch(f"{dir_pattern}[^/]*table 7[^/]*", name.lower())
        ]
        if len(candidates) == 1:
            state_by_workbook[
                office, f"asr_{(year - 1) % 100}{year % 100}/{candidates[0]}"
            ] = state
    decoded_rows = files.read_sheets(spark, messy).collect()
    return [
        (
            state_by_workbook[row[:2]],
            row.office_id,
            row.school_year,
            row.row_no,
            row.cells,
            LANDED_AT,
        )
        for row in decoded_rows
        if row[:2] in state_by_workbook
    ]


@pytest.fixture(scope="module")
def recovered(messy, tmp_path_factory) -> str:
    """Copy the ``messy`` dataset, replacing its report rows with rows assembled from its page fragments."""
    rows = [
        (*row, LANDED_AT)
        for row in collect_rows(run_definition("assemble_page_tables", messy))
    ]
    return copy_delivery(messy, tmp_path_factory.mktemp("recovered"), report_rows=rows)


def test_computes_county_averages_from_archives(spark, messy, archived_rows, tmp_path):
    actual = end_to_end.archives_to_county_adm(spark, messy, str(tmp_path))
    assert assert_matches_definition(
        actual,
        "county_rolling_adm",
        copy_delivery(messy, tmp_path / "in", sheet_rows=archived_rows),
    )
    quarantine_df = (
        OutputTables(spark, tmp_path)
        .table("archive_sheets")
        .quarantine()
        .where("office_id = 9102")
    )
    reasons = {
        2017: "several_matches",
        2018: "legacy_format",
        2019: "unreadable",
        2023: "not_a_workbook",
    }
    assert_rows(
        quarantine_df.select("school_year", "reason"),
        (reasons | dict.fromkeys([2020, 2021, 2022], "no_match")).items(),
    )


def test_builds_panel_from_page_text(spark, messy, recovered, tmp_path):
    assert assert_matches_definition(
        end_to_end.reports_to_panel(spark, messy, str(tmp_path)),
        "clean_published_panel",
        recovered,
    )
    outputs = OutputTables(spark, tmp_path)
    assert assert_matches_definition(
        outputs.table("summaries").read(), "published_summaries", recovered
    )
    n_malformed = run_definition("audit_page_ranges", recovered).rows_wrong_width.sum()
    assert outputs.table("page_tables").quarantine().count() == n_malformed > 0


def test_model_comparison_pivots_selected_years_into_columns(
    spark, messy, recovered, tmp_path
):
    def format_number(number: float | None) -> str:
        return (
            "NA"
            if number is None
            else f"{round(number, 4) + 0.0:.4f}".rstrip("0").rstrip(".")
        )

    def format_column(fit: brute_force.LeastSquaresFit | None) -> list[str | None]:
        if fit is None or fit.n < 7:
            return [None] * 7
        adjusted_r2 = 1 - fit.rss / fit.tss * (fit.n - 1) / fit.df
        return [
            *(
                f"{format_number(fit.term(j)[0])}/{format_number(fit.term(j)[2])}"
                for j in range(6)
            ),
            format_number(adjusted_r2),
        ]

    years = (2018, 2026, 2030)
    terms = [*brute_force.TERMS, "adj. R square"]
    expected = []
    fits = brute_force.fit_by_state_year(
        pd.concat(
            run_definition("clean_published_panel", input_dir)
            for input_dir in (messy, recovered)
        )
    )
    for state in {
        state for (state, fy), fit in fits.items() if fy in years and fit.n >= 7
    }:
        expected += zip(
            [state] * 7,
            terms,
            range(7),
            *(format_column(fits.get((state, fy))) for fy in years),
        )
    actual = end_to_end.model_comparison(spark, messy, str(tmp_path), years)
    assert actual.columns[3:] == ["FY2018", "FY2026", "FY2030"]
    assert_rows(actual, expected)
    assert OutputTables(spark, tmp_path).table("fit_statistics").read().count() == len(
        fits
    )


def test_full_pipeline_resumes_after_failure(
    spark, messy, archived_rows, recovered, tmp_path
):
    sheet_rows = read_table_rows(messy, "sheet_rows") + archived_rows
    expected = []
    for source, input_dir in {"rows": messy, "fragments": recovered}.items():
        combined_dir = copy_delivery(
            input_dir, tmp_path / source, sheet_rows=sheet_rows
        )
        expected += [
            (source, *row)
            for row in collect_rows(run_definition("discrepancies", combined_dir))
        ]

    outputs = OutputTables(spark, tmp_path / "out")
    with stopped_before_commit_of("panel"):
        end_to_end.verify_published_adm(spark, messy, outputs.folder)
    assert_rows(end_to_end.verify_published_adm(spark, messy, outputs.folder), expected)
    versions = {"archive_files": 1, "districts": 1, "county_adm": 1, "panel": 2}
    assert {name: outputs.table(name).version for name in versions} == versions


def test_recomputes_only_stages_downstream_of_changed_input(spark, tmp_path):
    outputs = OutputTables(spark, tmp_path / "out")
    for change, version in [
        ({}, 1),
        ({}, 1),
        ({"key_rules": [(1, 1, "crosswalk", "alder county", "010")]}, 2),
    ]:
        end_to_end.archives_to_county_adm(
            spark, land(tmp_path / "in", **change), outputs.folder
        )
        assert (
            outputs.table("archive_sheets").version,
            outputs.table("crosswalk").version,
        ) == (1, version)
    assert_rows(outputs.table("crosswalk").read(), [(1, "alder", "01")])


def test_nothing_is_written_if_an_input_is_missing(spark, tmp_path):
    with pytest.raises(InputError, match="report_fragments"):
        end_to_end.verify_published_adm(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
