"""Tests that incremental merges into stored tables match a full recomputation."""

from rollbook.plans import enrollment, maintenance
from rollbook.sources.tables import OutputTables
from tests.brute_force import get_latest_editions
from tests.building import (
    copy_delivery,
    make_district_cells,
    land,
    make_reissue_rows,
    make_sheet_rows,
    read_table_rows,
)
from tests.comparing import assert_matches_definition, assert_rows, run_definition
from tests.stopping import stopped_before_commit_of

SHEET_KEY = ["office_id", "school_year"]


def make_latest_edition_delivery(source_dir, target_dir) -> tuple[str, dict]:
    """Copy a delivery, replacing each sheet with its latest edition. Return the path and the editions by sheet."""
    editions, reissued_rows = get_latest_editions(
        read_table_rows(source_dir, "sheet_reissues")
    )
    unchanged_rows = [
        row
        for row in read_table_rows(source_dir, "sheet_rows")
        if row[1:3] not in editions
    ]
    return (
        copy_delivery(
            source_dir, target_dir, sheet_rows=unchanged_rows + reissued_rows
        ),
        editions,
    )


def test_reissue_merge_is_atomic_and_independent_of_batching(spark, messy, tmp_path):
    merged_dir, editions = make_latest_edition_delivery(messy, tmp_path / "merged")
    expected = run_definition("clean_enrollment", merged_dir)
    expected.insert(
        3,
        "edition",
        [editions.get(tuple(key), 1) for key in expected[SHEET_KEY].values],
    )
    reissues = read_table_rows(messy, "sheet_reissues")
    output_dir = str(tmp_path / "out")
    newer_reissues = [row for row in reissues if row[3] > 2]

    initial_df = maintenance.merge_reissued_sheets(
        spark,
        copy_delivery(messy, tmp_path / "a", sheet_reissues=newer_reissues[::2]),
        output_dir,
    )
    second_batch_dir = copy_delivery(
        messy, tmp_path / "b", sheet_reissues=newer_reissues[1::2]
    )
    with stopped_before_commit_of("current_districts"):
        maintenance.merge_reissued_sheets(spark, second_batch_dir, output_dir)
    stored_df = OutputTables(spark, output_dir).table("current_districts").read()
    assert_rows(
        stored_df.filter("name IS NOT NULL").select(initial_df.columns), initial_df
    )

    maintenance.merge_reissued_sheets(spark, second_batch_dir, output_dir)
    older_reissues_dir = copy_delivery(
        messy, tmp_path / "c", sheet_reissues=[row for row in reissues if row[3] == 2]
    )
    assert_rows(
        maintenance.merge_reissued_sheets(spark, older_reissues_dir, output_dir),
        expected,
    )
    assert_rows(maintenance.merge_reissued_sheets(spark, messy, output_dir), expected)
    assert (
        OutputTables(spark, output_dir)
        .table("current_districts_reissue_quarantine")
        .read()
        .count()
        > 0
    )


def test_refresh_emits_each_change_once_and_matches_full_recomputation(
    spark, messy, tmp_path
):
    merged_dir, _ = make_latest_edition_delivery(messy, tmp_path / "merged")
    join_keys = ["state_id", "county_id", "school_year", "fy"]
    diff = run_definition("county_rolling_adm", messy).merge(
        run_definition("county_rolling_adm", merged_dir),
        "outer",
        join_keys,
        indicator=True,
    )
    old = diff.adm_calculated_x
    new = diff.adm_calculated_y
    diff["change"] = (
        diff["_merge"]
        .astype(str)
        .map({"left_only": "delete", "right_only": "insert", "both": "update"})
    )
    changed = diff[
        (diff.change != "update")
        | (old.isna() != new.isna())
        | ((old - new).abs() > 1e-6)
    ]
    expected = changed[[*join_keys, "change", "adm_calculated_x", "adm_calculated_y"]]
    assert set(expected.change) == {"insert", "update", "delete"}

    outputs = OutputTables(spark, tmp_path / "out")
    enrollment.county_rolling_adm(spark, messy, outputs.folder)
    with stopped_before_commit_of("county_adm"):
        maintenance.refresh_county_adm(spark, messy, outputs.folder)
    assert_rows(maintenance.refresh_county_adm(spark, messy, outputs.folder), expected)
    version = outputs.table("county_adm").version
    assert_rows(maintenance.refresh_county_adm(spark, messy, outputs.folder), [])
    assert outputs.table("county_adm").version == version
    assert_rows(
        outputs.table("county_adm_changes").read().drop("applied_to_version"), expected
    )
    assert_matches_definition(
        outputs.table("county_adm").read(), "county_rolling_adm", merged_dir
    )


def test_name_history_backfills_late_arriving_states_idempotently(
    spark, messy, tmp_path
):
    on_time = [
        row
        for row in read_table_rows(messy, "sheet_rows")
        if row[2] <= 2016 or row[0] == 9002
    ]
    maintenance.district_name_history(
        spark, copy_delivery(messy, tmp_path / "in", sheet_rows=on_time), str(tmp_path)
    )
    for _ in range(2):
        actual_df = maintenance.district_name_history(spark, messy, str(tmp_path))
        assert_matches_definition(actual_df, "district_name_history", messy)


def test_late_arriving_first_editions_merge_without_overwriting_reissues(
    spark, tmp_path
):
    def run_merge(**tables):
        merged_df = maintenance.merge_reissued_sheets(
            spark, land(tmp_path / "in", **tables), str(tmp_path)
        )
        return merged_df.select("school_year", "row_no", "edition")

    districts = [
        make_district_cells("010", "Ash", 1),
        make_district_cells("020", "Birch", 2),
    ]
    initial_df = run_merge(
        sheet_rows=make_sheet_rows(2012, districts)[:1],
        sheet_reissues=make_reissue_rows(2, make_sheet_rows(2014, districts[:1])),
    )
    assert_rows(initial_df, [(2012, 6, 1), (2014, 6, 2)])
    updated_df = run_merge(
        sheet_rows=make_sheet_rows(2012, districts)[1:]
        + make_sheet_rows(2013, districts[:1])
        + make_sheet_rows(2014, districts)
    )
    assert_rows(updated_df, [(2012, 6, 1), (2012, 7, 1), (2013, 6, 1), (2014, 6, 2)])


def test_late_arriving_rows_split_and_merge_name_history_versions(spark, tmp_path):
    def run_merge(office_id: int, names: dict[int, str]):
        rows = [
            make_sheet_rows(
                year, [make_district_cells("010", name, 1)], office_id=office_id
            )[0]
            for year, name in names.items()
        ]
        history_df = maintenance.district_name_history(
            spark, land(tmp_path / "in", sheet_rows=rows), str(tmp_path)
        )
        return history_df.select("version", "name", "valid_from", "valid_to")

    assert_rows(run_merge(10, {}), [])
    assert_rows(run_merge(10, {2012: "a", 2014: "a"}), [(1, "a", 2012, None)])
    with stopped_before_commit_of("district_yearly_names"):
        run_merge(10, {2013: "b"})
    assert_rows(
        run_merge(11, {2013: "c"}),
        [(1, "a", 2012, 2012), (2, "b", 2013, 2013), (3, "a", 2014, None)],
    )
    assert_rows(run_merge(9, {2013: "a"}), [(1, "a", 2012, None)])
