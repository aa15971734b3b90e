"""Test that streaming jobs match the batch results regardless of arrival order, micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pytest

from rollbook.session import materialize
from rollbook.sources.tables import OutputTables
from rollbook.streaming import deliveries, reports, sheets
from tests import brute_force
from tests.building import (
    copy_delivery,
    make_district_cells,
    land,
    make_report_rows,
    make_sheet_rows,
    read_table_rows,
)
from tests.comparing import (
    assert_matches_definition,
    assert_rows,
    get_executed_plan,
    run_definition,
    session_settings,
)
from tests.stopping import stopped_before_commit_of


@pytest.fixture
def outputs(spark, tmp_path) -> OutputTables:
    return OutputTables(spark, tmp_path / "out")


@pytest.fixture
def follow(spark, messy, tmp_path, outputs):
    """Return a runner that streams randomly ordered rows in three files, simulating crashes before and after a commit."""

    def run_with_restarts(job, source_table: str, last_table: str):
        rows = read_table_rows(messy, source_table)
        Random(5).shuffle(rows)
        folder = copy_delivery(messy, tmp_path / "in", **{source_table: rows[::3]})
        job(spark, folder, outputs.folder)

        # Delete the checkpoint commit log to simulate a crash just after the last micro-batch was written.
        for commit_file in (tmp_path / "out" / "checkpoints").glob("*/commits/*"):
            commit_file.unlink()
        job(spark, folder, outputs.folder)

        for part in (1, 2):
            land(tmp_path / "in", **{source_table: rows[part::3]})
        with stopped_before_commit_of(last_table):
            job(spark, folder, outputs.folder, files_per_batch=1)
        return job(spark, folder, outputs.folder, files_per_batch=1)

    return run_with_restarts


def test_enrollment_rows_are_appended_exactly_once(follow, messy, outputs):
    result_df = follow(
        sheets.stream_enrollment_ingest, "sheet_rows", "landed_districts"
    )
    assert_matches_definition(result_df, "stream_enrollment_ingest", messy)
    malformed_pdf = run_definition("row_roles", messy).query("role == 'unknown_width'")
    assert_rows(
        outputs.table("landed_districts")
        .quarantine()
        .select(*malformed_pdf.columns[:3], "reason"),
        malformed_pdf,
    )


@pytest.mark.parametrize("last_table", ["live_county_adm", "landed_pairings"])
def test_late_rows_update_rolling_averages(follow, messy, last_table):
    result_df = follow(sheets.stream_county_rolling_adm, "sheet_rows", last_table)
    assert_matches_definition(result_df, "stream_county_rolling_adm", messy)


def test_late_arriving_counties_and_ids_are_backfilled(spark, tmp_path, outputs):
    def ingest_rows(rows: list[tuple]):
        result_df = sheets.stream_county_rolling_adm(
            spark, land(tmp_path / "in", sheet_rows=rows), outputs.folder
        )
        return result_df.select("county_id", "school_year", "adm", "adm_calculated")

    assert_rows(ingest_rows([]), [])
    assert_rows(
        ingest_rows(
            make_sheet_rows(2012, [make_district_cells(None, "Ash County", 10)])
            + make_sheet_rows(2014, [make_district_cells("011", "Town", 2)])
        ),
        [],
    )
    expected = [("01", 2012, 10, None), ("01", 2013, 30, None), ("01", 2014, 2, 14)]
    assert_rows(
        ingest_rows(
            make_sheet_rows(2013, [make_district_cells("010", "Ash County", 30)])
        ),
        expected,
    )


def test_late_rows_merge_into_delivery_sessions(follow, messy):
    result_df = follow(deliveries.stream_delivery_sessions, "sheet_rows", "deliveries")
    assert_matches_definition(result_df, "stream_delivery_sessions", messy)


def test_alerts_are_emitted_exactly_once(follow, messy, outputs):
    result_df = follow(reports.stream_reconcile_adm, "report_rows", "report_tallies")
    assert_matches_definition(result_df, "stream_reconcile_adm", messy)
    assert_matches_definition(
        outputs.table("alerts").read().drop("landed_at"), "discrepancies", messy
    )


def test_streaming_regression_counts_each_row_exactly_once(follow, messy):
    fits = brute_force.fit_by_state_year(run_definition("clean_published_panel", messy))
    expected = [
        (*key, term, fit.n, fit.term(j)[0])
        for key, fit in fits.items()
        for j, term in enumerate(brute_force.TERMS)
    ]
    assert_rows(
        follow(reports.stream_yearly_regression, "report_rows", "live_coefficients"),
        expected,
        1e-7,
    )


def test_upsert_keeps_latest_edition_regardless_of_arrival_order(
    follow, messy, tmp_path
):
    reissues = read_table_rows(messy, "sheet_reissues")
    latest_editions, latest_rows = brute_force.get_latest_editions(reissues)
    clean_pdf = run_definition(
        "clean_enrollment",
        copy_delivery(messy, tmp_path / "highest", sheet_rows=latest_rows),
    )
    expected = []
    for (office, year), edition in latest_editions.items():
        sheet_pdf = clean_pdf[
            (clean_pdf.office_id == office) & (clean_pdf.school_year == year)
        ]
        n_editions = len({row[3] for row in reissues if row[1:3] == (office, year)})
        n_rows = sum(row[1:3] == (office, year) for row in latest_rows)
        expected.append(
            (
                office,
                year,
                edition,
                n_editions,
                n_rows,
                len(sheet_pdf),
                sheet_pdf.adm_tot.sum(),
            )
        )
    assert_rows(
        follow(sheets.stream_reissue_upsert, "sheet_reissues", "reissue_receipts"),
        expected,
    )


def test_late_archives_update_archive_log(follow, messy, outputs):
    previous_content, expected = {}, []
    for archive_id, _, office, year, _, content in sorted(
        read_table_rows(messy, "zip_archives"), key=lambda r: (r[4], r[0])
    ):
        files = brute_force.unpack_archive(content)
        if files is None:
            expected.append(
                (
                    archive_id,
                    office,
                    year,
                    "missing" if content is None else "damaged",
                    None,
                    None,
                )
            )
        else:
            status = {None: "first", content: "repeat"}.get(
                previous_content.get((office, year)), "revision"
            )
            expected.append(
                (
                    archive_id,
                    office,
                    year,
                    status,
                    len(files),
                    sum(len(data) for _, data in files),
                )
            )
            previous_content[office, year] = content
    assert_rows(
        follow(deliveries.stream_archive_ingest, "zip_archives", "archive_log"),
        expected,
    )
    members_table = outputs.table("archive_members")
    assert members_table.read().count() == sum(row[4] or 0 for row in expected)
    assert all(
        Path(outputs.path("downloads"), row.location).is_file()
        for row in members_table.read().collect()
    )
    assert members_table.quarantine().count() == sum(row[4] is None for row in expected)


def test_micro_batch_uses_skew_join_for_large_report(spark, tmp_path, monkeypatch):
    report_plan = [(report_id, 1, 10, 2020, 1, 1) for report_id in range(40)]
    rows = [
        row
        for report_id in range(40)
        for row in make_report_rows(
            report_id, [["Ash", *"1" * 11]] * (5 if report_id else 5000)
        )
    ]
    for part in range(4):
        land(tmp_path, report_rows=rows[part::4], report_plan=report_plan[part::4])
    executed_plans = []

    def capture_plan_and_materialize(df):
        df.collect()
        executed_plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(reports, "materialize", capture_plan_and_materialize)
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 500,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 500,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with session_settings(spark, skew_join_conf):
        assert reports.stream_yearly_regression(spark, str(tmp_path)).first().n == len(
            rows
        )
    assert "skew=true" in executed_plans[0]
