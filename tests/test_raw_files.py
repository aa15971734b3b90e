"""End-to-end tests from downloaded files and built-in rules to county averages, using synthetic enrollment data."""

from rollbook.plans.end_to_end import archives_to_county_adm
from rollbook.sources.inputs import InputTables
from rollbook.sources.known_rules import build_tennessee_rules
from rollbook.sources.raw_files import scan_archives, scan_stores
from tests.building import make_district_cells, make_workbook, make_zip
from tests.comparing import assert_rows


def test_computes_county_adm_from_archives_with_builtin_rules(spark, tmp_path):
    rows_by_year = {
        2012: [
            make_district_cells(None, "Davidson County", 8000),
            make_district_cells(None, "Shelby County", 5000),
        ],
        2013: [
            make_district_cells("190", "Davidson County", 8100),
            make_district_cells("790", "Shelby County", 5100),
        ],
        2014: [
            make_district_cells("190", "Davidson County", 8200),
            make_district_cells("792", "Shelby County", 5200),
        ],
        2019: [
            make_district_cells("190", "Davidson County", 8300),
            make_district_cells("985", "State-Run District", 400),
        ],
    }
    for year, rows in rows_by_year.items():
        folder = (
            tmp_path
            / "downloads"
            / "state_id=47"
            / "office_id=1"
            / f"school_year={year}"
        )
        folder.mkdir(parents=True)
        (folder / "Final [1].ZIP").write_bytes(
            make_zip([("Table 7.xlsx", make_workbook(dict(enumerate(rows, 6))))])
        )
    tables = {
        "zip_archives": scan_archives(spark, tmp_path / "downloads"),
        **build_tennessee_rules(spark, 47),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))

    davidson_adm = [8000, 8100 + 103, 8200 + 177, 8300 + 302 + 144]
    shelby_adm = [5000, 5100 - 103, 5200 - 177, 400]
    expected = [
        (county_id, fy, sum(totals[start : start + 3]) / 3)
        for county_id, totals in {"19": davidson_adm, "79": shelby_adm}.items()
        for start, fy in enumerate([2016, 2021])
    ]
    result_df = archives_to_county_adm(spark, str(tmp_path)).dropna()
    assert_rows(result_df.select("county_id", "fy", "adm_calculated"), expected)


def test_scan_stores_returns_paths_relative_to_office_folder(spark, tmp_path):
    paths = ["reports/fy 2020.pdf", "enrollment/asr_1112/Édition [2]/Table 7%.xlsx"]
    for path in paths:
        (tmp_path / "office_id=10" / path).parent.mkdir(parents=True)
        (tmp_path / "office_id=10" / path).write_text("abc")
    listing_df = scan_stores(spark, tmp_path)
    assert (
        listing_df.dtypes == InputTables(spark, tmp_path).empty("file_listing").dtypes
    )
    assert_rows(listing_df.drop("modified_at"), [(10, path, 3) for path in paths])


def test_scan_archives_includes_empty_and_underscore_prefixed_files(spark, tmp_path):
    folder = tmp_path / "state_id=1" / "office_id=2" / "school_year=2020"
    folder.mkdir(parents=True)
    (folder / "cut off.zip").write_bytes(b"")
    (folder / "_draft.zip").write_bytes(b"abc")
    result_df = scan_archives(spark, tmp_path).drop("archive_id", "landed_at")
    assert_rows(result_df, [(1, 2, 2020, b""), (1, 2, 2020, b"abc")])
