"""Tests for archive extraction, file landing and workbook parsing. All test data is synthetic."""

import hashlib
import shutil
from pathlib import Path
from random import Random

import pytest

from rollbook.operators import waves
from rollbook.plans import end_to_end, files
from rollbook.plans.steps.files import archive_members
from rollbook.session import materialize
from rollbook.sources import archives, workbooks
from rollbook.sources.inputs import InputTables
from rollbook.sources.tables import OutputTables
from tests.brute_force import unpack_archive
from tests.building import (
    LANDED_AT,
    make_district_cells,
    land,
    read_table_rows,
    make_workbook,
    make_workbook_from_xml,
    make_zip,
)
from tests.comparing import assert_rows, get_executed_plan, session_settings


@pytest.fixture(scope="module")
def members(messy) -> list[tuple]:
    """Return the members of all valid archives, ordered so that later entries overwrite earlier ones."""
    downloads = sorted(
        read_table_rows(messy, "zip_archives"), key=lambda row: (row[4], row[0])
    )
    return [
        (
            office_id,
            f"asr_{(year - 1) % 100}{year % 100}/{name}",
            state_id,
            year,
            archive_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        for archive_id, state_id, office_id, year, _, content in downloads
        for name, data in unpack_archive(content) or []
    ]


def snapshot_files(folder: Path) -> dict[str, tuple]:
    paths = [path for path in folder.rglob("*") if path.is_file()]
    return {
        str(p.relative_to(folder)): (
            hashlib.sha256(p.read_bytes()).hexdigest(),
            p.stat().st_mtime_ns,
        )
        for p in paths
    }


def test_extracts_all_archive_members(spark, messy, members):
    actual_df = archive_members(spark, messy).filter("path IS NOT NULL").drop("reason")
    assert_rows(
        actual_df,
        [
            (archive_id, path, size, digest)
            for _, path, _, _, archive_id, size, digest in members
        ],
    )


def test_lands_latest_files_idempotently(spark, messy, members, tmp_path):
    expected = {row[:2]: row for row in members}.values()
    assert_rows(files.land_archives(spark, messy, str(tmp_path / "out put")), expected)

    outputs = OutputTables(spark, tmp_path / "out put")
    snapshot = snapshot_files(tmp_path / "out put" / "files")
    assert_rows(
        outputs.table("file_catalog").read().select("location", "sha256"),
        [(k, v[0]) for k, v in snapshot.items()],
    )
    assert "9102/asr_1415/[a] é/old/Table 7.xlsx" in snapshot
    reasons_df = (
        outputs.table("landed_files")
        .quarantine()
        .filter("office_id = 9102")
        .select("reason")
    )
    assert_rows(reasons_df, [("missing",), *[("unreadable",), ("unsafe_name",)] * 2])

    assert_rows(files.land_archives(spark, messy, outputs.folder), expected)
    assert snapshot_files(tmp_path / "out put" / "files") == snapshot


def write_workbook_delivery(tmp_path: Path, contents_by_name: dict[str, bytes]) -> str:
    return land(
        tmp_path / "in",
        zip_archives=[(1, 1, 10, 2020, LANDED_AT, make_zip(contents_by_name.items()))],
    )


def test_decodes_all_cell_types(spark, tmp_path):
    shared_strings = """<si><t> plain\t</t></si>
        <si><r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></si>
        <si><t/></si>"""
    rows_xml = """
        <row r="1"><c r="Z1" t="inlineStr"><is><t>A wide title</t></is></c></row>
        <row r="5"><c r="E5"><v>1</v></c><c r="F5" t="s"><v>2</v></c></row>
        <row r="6"><c r="A6" t="s"><v>0</v></c><c r="B6" t="s"><v>1</v></c><c r="D6"><v>1.50E+2</v></c></row>
        <row r="7"><c r="A7" t="e"><v>#REF!</v></c><c r="G7" t="inlineStr"><is><t> </t></is></c></row>
        <row r="9"><c r="B9"><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>a &amp; b</v></c><c><f>B9</f></c></row>
        <row><c t="inlineStr"><is><r><t>in </t></r><r><t>line</t></r></is></c></row>"""
    contents_by_name = {
        "good.XLSX": make_workbook_from_xml(rows_xml, shared_strings),
        "torn.xlsx": make_workbook_from_xml(rows_xml + "<row>", shared_strings),
        "dangling.xlsx": make_workbook_from_xml(rows_xml),
        "empty.xlsx": b"",
        "old.xls": b"binary",
        "notes.txt": b"ignored",
    }
    actual_df = files.read_sheets(
        spark, write_workbook_delivery(tmp_path, contents_by_name), str(tmp_path)
    )
    cells = {
        6: ["plain", "rich", None, "1.50E+2"],
        9: [None, "2", "a & b", None],
        10: ["in line", None, None, None],
    }
    assert_rows(
        actual_df,
        [
            (10, "asr_1920/good.XLSX", row_no, 2020, [*row, None])
            for row_no, row in cells.items()
        ],
    )

    quarantine_df = OutputTables(spark, tmp_path).table("workbook_rows").quarantine()
    unreadable = [
        (f"{name}.xlsx", "unreadable") for name in ("torn", "dangling", "empty")
    ]
    assert_rows(
        quarantine_df.selectExpr("substring(path, 10)", "reason"),
        [*unreadable, ("old.xls", "legacy_format")],
    )


def test_sheets_round_trip_with_custom_skip_rows(spark, data_dir, tmp_path):
    sheets = {}
    for _, office, year, row_no, cells, _ in read_table_rows(
        data_dir / "sf0.001", "sheet_rows"
    ):
        sheets.setdefault(f"{office}-{year}.xlsx", {})[row_no] = [
            (cell or "").strip(" \t") or None for cell in cells
        ]
    contents_by_name = {
        name: make_workbook({**rows, 2: ["heading"] * 20})
        for name, rows in sheets.items()
    }
    expected = [
        (10, f"asr_1920/{name}", row_no, 2020, [*cells, *[None] * (20 - len(cells))])
        for name, rows in sheets.items()
        for row_no, cells in rows.items()
        if row_no > 2 and any(cells)
    ]
    assert_rows(
        files.read_sheets(
            spark, write_workbook_delivery(tmp_path, contents_by_name), skip_rows=1
        ),
        expected,
    )


def test_multi_chunk_member_lands_intact_without_shuffling_content(spark, tmp_path):
    payload = Random(1).randbytes(20 * archives.CHUNK_BYTES + 17)
    input_dir = write_workbook_delivery(tmp_path, {"large.bin": payload})
    digest = hashlib.sha256(payload).hexdigest()
    catalog_df = files.land_archives(spark, input_dir, str(tmp_path))
    assert_rows(catalog_df.select("size_bytes", "sha256"), [(len(payload), digest)])
    assert (
        tmp_path / "files" / "10" / "asr_1920" / "large.bin"
    ).read_bytes() == payload

    plan = get_executed_plan(
        archives.get_latest_files(
            InputTables(spark, input_dir).read("zip_archives")
        ).rows
    )
    assert "content" not in plan.partition("MapInArrow")[0]


def test_reads_sheets_beyond_excel_row_and_column_limits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "BUFFERED_CHUNKS", 0)
    monkeypatch.setattr(workbooks, "BUFFERED_VALUES", 1)
    rows_xml = '<row r="6"><c r="A6"><v>1</v></c></row><row r="2000000"><c r="XFE2000000"><v>2</v></c></row>'
    actual_df = files.read_sheets(
        spark,
        write_workbook_delivery(
            tmp_path, {"vast.xlsx": make_workbook_from_xml(rows_xml)}
        ),
    )
    assert_rows(
        actual_df.select("row_no", "cells"),
        [(6, ["1", *[None] * 16_384]), (2_000_000, [*[None] * 16_384, "2"])],
    )


def test_landed_folders_and_archives_yield_same_districts(spark, messy, tmp_path):
    outputs = OutputTables(spark, tmp_path)
    files.land_archives(spark, messy, outputs.folder)
    end_to_end.archives_to_county_adm(spark, messy, outputs.folder)
    actual_df = files.folders_to_districts(
        spark, messy, outputs.folder, root=outputs.path("files")
    )
    assert_rows(
        outputs.table("folder_sheets").read(), outputs.table("archive_sheets").read()
    )
    assert_rows(actual_df.drop("path"), outputs.table("districts").read())
    assert actual_df.count() > 0


def test_rerun_reflects_added_and_deleted_files(spark, tmp_path):
    input_dir = land(
        tmp_path, zip_archives=[(n, n, 10, 2020, LANDED_AT, None) for n in (2, 1)]
    )

    def write_workbook(path: str, total: int | None) -> None:
        (tmp_path / "files" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "files" / path).write_bytes(
            make_workbook({6: make_district_cells("10", "Ash", total)})
            if total
            else b""
        )

    def run_job(**options):
        districts_df = files.folders_to_districts(
            spark, input_dir, str(tmp_path / "out"), **options
        )
        return districts_df.select("state_id", "school_year", "path", "adm_tot")

    totals = {
        "10/y12/_Table 7.xlsx": 1,
        "10/y13/Table 7.xlsx": 2,
        "10/misc/Table 7.xlsx": 3,
        "11/y12/Table 7.xlsx": 4,
    }
    totals |= {
        "10/y13/Table 70.xlsx": None,
        "10/y14/table 7.xlsx": None,
        "10/y15/Roll.xlsx": 5,
    }
    for path, total in totals.items():
        write_workbook(path, total)
    assert_rows(run_job(), [(1, 2012, "y12/_Table 7.xlsx", 1)])
    outputs = OutputTables(spark, tmp_path / "out")
    expected_quarantine = [
        (10, 2013, "several_matches"),
        (10, 2015, "no_match"),
        (11, 2012, "unknown_office"),
    ]
    assert_rows(outputs.table("folder_workbooks").quarantine(), expected_quarantine)
    assert_rows(
        outputs.table("folder_sheets").quarantine().select("school_year", "reason"),
        [(2014, "unreadable")],
    )
    assert_rows(run_job(phrase="roll"), [(1, 2015, "y15/Roll.xlsx", 5)])

    shutil.rmtree(tmp_path / "files" / "10" / "y12")
    write_workbook("10/y13/final/Table 7.xlsx", 6)
    write_workbook("10/y14/table 7.xlsx", 7)
    assert_rows(
        run_job(),
        [(1, 2013, "y13/final/Table 7.xlsx", 6), (1, 2014, "y14/table 7.xlsx", 7)],
    )


def get_exchange_columns(df) -> set[str]:
    """Return the names of all columns that pass through a shuffle or broadcast exchange in the executed plan."""
    columns = set()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if "Exchange" in node.nodeName():
            columns |= set(node.schema().fieldNames())
    return columns


@pytest.mark.parametrize("job", [files.read_sheets, files.land_archives])
def test_files_over_broadcast_limit_are_batched_without_exchanging_content(
    spark, messy, monkeypatch, job
):
    expected_df = job(spark, messy)
    exchange_columns = []

    def materialize_spy(df):
        exchange_columns.append(get_exchange_columns(df))
        return materialize(df)

    monkeypatch.setattr(archives, "MAX_BROADCAST_ROWS", 25)
    monkeypatch.setattr(waves, "materialize", materialize_spy)
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert_rows(job(spark, messy), expected_df)
    assert sum(
        "numbers" in cols for cols in exchange_columns
    ) > 1 and "content" not in set().union(*exchange_columns)


@pytest.mark.parametrize("from_files", [True, False])
def test_each_batch_is_bounded_and_reads_only_its_own_input_files(
    spark, tmp_path, from_files
):
    for remainder in range(3):
        land(
            tmp_path,
            zip_archives=[
                (n, 1, 10, 2020, LANDED_AT, b"") for n in range(remainder, 12, 3)
            ],
        )
    downloads_df = InputTables(spark, tmp_path).read("zip_archives")
    batch_sizes = []

    def process_batch(payload_df, keys_df):
        batch_sizes.append((payload_df.count(), keys_df.count()))
        assert not from_files or payload_df.rdd.getNumPartitions() == 1
        return payload_df.join(keys_df, "archive_id").select("archive_id")

    payload_df = downloads_df if from_files else materialize(downloads_df)
    actual_df = waves.process_in_batches(
        payload_df,
        spark.range(12).toDF("archive_id"),
        "archive_id",
        process_batch,
        max_rows=4,
    )
    assert_rows(actual_df, zip(range(12)))
    assert batch_sizes == [(4, 4)] * 3
