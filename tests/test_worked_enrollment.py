"""Test the enrollment jobs and their steps on small synthetic datasets against hand-computed results."""

import pytest

from rollbook.plans import enrollment, files
from rollbook.plans.steps import files as file_steps
from rollbook.plans.steps import membership, sheets
from tests.building import (
    LANDED_AT,
    make_district_cells,
    land,
    make_reissue_rows,
    make_sheet_rows,
)
from tests.comparing import assert_rows, collect_rows


@pytest.fixture(scope="module")
def ledgered(tmp_path_factory) -> str:
    """Create one sheet whose data rows, starting at row 6, exercise every rule type."""
    district_rows = [
        make_district_cells("10", " Ash County\t", 100),
        make_district_cells("011", "Twin", 20),
        make_district_cells("020", "Birch County", 200),
        make_district_cells("021", "Twin", "1,0"),
        make_district_cells(None, "TWIN", 5),
        make_district_cells("985", "State Run", 7),
        make_district_cells(None, "Nameless", 3),
        make_district_cells("031", "Orphan", 4),
        make_district_cells("999", "Ruled", 1),
    ]
    rules = [
        (2, 1, "county_id", "985", "01"),
        (1, 1, "county_id", "985", "02"),
        (4, 1, "district_id", "ruled", "032"),
        (3, 1, "district_id", "ruled", "012"),
        (5, 1, "crosswalk", "a county b county", "077"),
    ]
    transfers = [
        (2, "020", "010", 50),
        (1, "010", "020", 10),
        (3, "011", "011", 2),
        (4, "021", "555", 6),
    ]
    adjustments = [
        (1, 1, 2, "010", 1000),
        (3, 1, 1, "010", 2000),
        (2, 1, 1, "010", 30),
        (4, 2, 9, "010", -4),
    ]
    return land(
        tmp_path_factory.mktemp("ledgered"),
        sheet_rows=make_sheet_rows(2020, district_rows),
        sheet_reissues=make_reissue_rows(2, make_sheet_rows(2020, district_rows[:1])),
        key_rules=rules,
        pupil_transfers=[(entry_id, 1, 2020, *rest) for entry_id, *rest in transfers],
        pupil_adjustments=[
            (entry_id, 1, stage, rank, target, 2020, delta)
            for entry_id, stage, rank, target, delta in adjustments
        ],
    )


@pytest.fixture(scope="module")
def gapped(tmp_path_factory) -> str:
    """Create sheets for one county with a two-year gap. Kindergarten enrollment is 10% of the total."""
    totals = {2012: 10, 2013: 20, 2014: 37.5, 2017: 67.5}
    cells_by_year = {
        year: ["010", "Ash County", str(total / 10), *[None] * 13, str(total)]
        for year, total in totals.items()
    }
    return land(
        tmp_path_factory.mktemp("gapped"),
        sheet_rows=[make_sheet_rows(year, [cells_by_year[year]])[0] for year in totals],
    )


@pytest.fixture(scope="module")
def untidy(tmp_path_factory) -> str:
    """Create a sheet that covers every row role, starting at its last title row."""
    raw_rows = [
        make_district_cells("1", "A title", 1),
        make_district_cells("No.", "Name", "Total"),
        make_district_cells("1234", "Elm", " 2.5"),
        make_district_cells(None, "Fir", "12d"),
        make_district_cells("7", " ", "1e2"),
        make_district_cells("", "The GRAND TOTAL", 9),
        ["stray"],
    ]
    rows = [
        (1, 10, 2020, row_no, cells, LANDED_AT)
        for row_no, cells in enumerate(raw_rows, 4)
    ]
    return land(tmp_path_factory.mktemp("untidy"), sheet_rows=rows)


@pytest.fixture(scope="module")
def stores(tmp_path_factory) -> str:
    paths = [
        "enrollment/a/TABLE 7.xlsx",
        "enrollment/a/Table_7.xlsx",
        "enrollment/b/Table 7 draft.xlsx",
        "enrollment/b/x/Table 7.xlsx",
        "enrollment/b/x/Table 70.xlsx",
        "enrollment/b/table 7/deep/notes.txt",
        "enrollment/stray.txt",
    ]
    listing = [(10, path, 5, LANDED_AT) for path in paths] + [
        (10, paths[0], 2, LANDED_AT.replace(year=2026))
    ]
    archives = [(1, 1, 10, 2000, LANDED_AT, None)]
    return land(
        tmp_path_factory.mktemp("stores"), file_listing=listing, zip_archives=archives
    )


PAIRINGS = [
    ("ash county", "010"),
    ("twin", "011"),
    ("ruled", "012"),
    ("birch county", "020"),
    ("twin", "021"),
    ("orphan", "031"),
    ("state run", "985"),
]

# Test cases by fixture name: (job, columns to select, expected rows).
WORKED_EXAMPLES = {
    "ledgered": [
        (enrollment.district_directory, "name district_id", PAIRINGS),
        (
            enrollment.build_crosswalk,
            "county county_id",
            [("ash", "01"), ("birch", "02"), ("a b county", "07")],
        ),
        (
            enrollment.backfill_district_ids,
            "row_no district_id backfilled",
            [(10, "011", True), (10, "021", True), (12, None, False)]
            + list(
                zip(
                    [6, 7, 8, 9, 11, 13, 14],
                    ["010", "011", "020", "021", "985", "031", "012"],
                    [False] * 7,
                )
            ),
        ),
        (
            enrollment.adjust_enrollment,
            "district_id transfer_delta adjustment_delta adm_adjusted",
            [
                ("010", -10, 26, 116),
                ("011", 2, 0, 22),
                ("011", 2, 0, 7),
                ("020", 10, 0, 210),
                ("021", -6, 0, None),
            ]
            + [
                ("021", -6, 0, -1),
                ("985", 0, 0, 7),
                ("031", 0, 0, 4),
                ("012", 0, 0, 1),
            ],
        ),
        (
            enrollment.county_year_totals,
            "county_id adm n_rows n_missing",
            [("01", 146, 4, 0), ("02", 216, 4, 1), ("03", 4, 1, 0)],
        ),
        (
            enrollment.county_adm_bridge,
            "county_id reported backfilled reassigned transferred added adm",
            [
                ("01", 121, 5, 0, -6, 26, 146),
                ("02", 200, 5, 7, 4, 0, 216),
                ("03", 4, 0, 0, 0, 0, 4),
            ],
        ),
        (
            enrollment.ledger_audit,
            "kind entry_id status effect",
            [("transfer_in", 1, "applied", 10), ("transfer_out", 1, "applied", -10)]
            + [("transfer_in", 2, "shadowed", 0), ("transfer_out", 2, "shadowed", 0)]
            + [("transfer_in", 3, "applied", 4), ("transfer_out", 3, "shadowed", 0)]
            + [("transfer_in", 4, "no_row", 0), ("transfer_out", 4, "applied", -6)]
            + [("adjustment", 1, "shadowed", 0), ("adjustment", 2, "applied", 30)]
            + [("adjustment", 3, "shadowed", 0), ("adjustment", 4, "applied", -4)],
        ),
        (enrollment.transfer_balance, "*", [(1, 2020, 4, 2, 14, -16, -2, 26, False)]),
        (
            enrollment.lost_enrollment,
            "row_no county_id reason",
            [(12, None, "no_id"), (13, "03", "unknown_county")],
        ),
        (
            enrollment.ambiguous_district_names,
            "*",
            [(1, "twin", ["011", "021"], 2, 1, 1, 5)],
        ),
        (
            membership.after_transfers,
            "adm_adjusted",
            zip([90, 22, 7, 210, None, -1, 7, 4, 1]),
        ),
        (
            membership.after_additions,
            "adm_adjusted",
            zip([126, 20, 5, 200, None, 5, 7, 4, 1]),
        ),
        (
            membership.unadjusted_county_sums,
            "county_id adm",
            [("01", 126), ("02", 212), ("03", 4)],
        ),
        (
            membership.totals_of_known_counties,
            "county_id adm",
            [("01", 146), ("02", 216)],
        ),
        (membership.totals_of_unknown_counties, "county_id adm", [("03", 4)]),
        (sheets.all_editions, "edition", zip([None] * 9 + [2])),
        (
            sheets.corrected_keys,
            "row_no county_id",
            enumerate(["01", "01", "02", "02", None, "02", None, "03", "01"], 6),
        ),
        (
            sheets.districts_in_order,
            "position row_no",
            enumerate([6, 7, 14, 8, 9, 13, 11, 10, 12], 1),
        ),
        (sheets.rows_without_id, "row_no name", [(10, "twin"), (12, "nameless")]),
        (sheets.name_id_pairings, "name district_id", PAIRINGS),
        (
            sheets.looked_up_ids,
            "row_no district_id",
            [(10, "011"), (10, "021"), (12, None)],
        ),
        (
            sheets.own_counties,
            "county_id",
            zip(["01", "01", "01", "02", "02", "03", "98"]),
        ),
        (sheets.printed_county_systems, "district_id", zip(["010", "020"])),
        (sheets.all_county_systems, "district_id", zip(["010", "020", "077"])),
        (sheets.bare_county_names, "county", zip(["ash", "birch", "a b county"])),
    ],
    "gapped": [
        (
            enrollment.district_directory,
            "first_year last_year n_years",
            [(2012, 2017, 4)],
        ),
        (
            enrollment.calendar_rolling_adm,
            "fy observed adm n_observed adm_calendar",
            [
                (2014, True, 10, 1, None),
                (2015, True, 20, 2, None),
                (2016, True, 37.5, 3, 22.5),
            ]
            + [
                (2017, False, 47.5, 2, 35),
                (2018, False, 57.5, 1, 47.5),
                (2019, True, 67.5, 1, 57.5),
            ],
        ),
        (
            membership.rolling_county_means,
            "adm_calculated",
            zip([None, None, 22.5, 125 / 3]),
        ),
        (
            membership.whole_county_means,
            "school_year whole",
            [(2012, None), (2013, None), (2014, 22), (2017, 42)],
        ),
        (membership.fiscal_years_of_sheets, "fy", zip([2014, 2015, 2016, 2019])),
        (
            sheets.districts_in_whole_pupils,
            "adm_k adm_tot",
            [(1, 10), (2, 20), (4, 38), (7, 68)],
        ),
    ],
    "untidy": [
        (
            sheets.row_roles,
            "row_no role",
            enumerate(
                [
                    "title",
                    "header",
                    "district",
                    "district",
                    "unnamed",
                    "noise",
                    "unknown_width",
                ],
                4,
            ),
        ),
        (
            sheets.row_layouts,
            "row_no layout",
            enumerate(["with_id", "without_id", "with_id", "with_id", "unknown"], 6),
        ),
        (sheets.district_names, "row_no name", [(6, "elm"), (7, "fir")]),
        (
            sheets.padded_ids,
            "row_no padded_id",
            enumerate(["1234", None, "007", None, None], 6),
        ),
        (sheets.parsed_totals, "row_no adm_tot", enumerate([2.5, None, 100, 9], 6)),
        (
            sheets.districts_without_grades,
            "*",
            [(10, 2020, 6, 1, "1234", "elm", 2.5), (10, 2020, 7, 1, None, "fir", None)],
        ),
    ],
    "stores": [
        (
            files.resolve_data_dirs,
            "folder nested n_files",
            [
                ("enrollment/a", False, 2),
                ("enrollment/b/x", True, 2),
                ("enrollment/b/table 7", True, 0),
            ],
        ),
        (
            files.build_workbook_manifest,
            "school_year status",
            [(None, "count_mismatch")] * 3,
        ),
        (file_steps.listed_files, "size_bytes n_sightings", [(2, 2)] + [(5, 1)] * 6),
        (
            file_steps.candidate_workbooks,
            "file_name",
            zip(
                ["TABLE 7.xlsx", "Table 7 draft.xlsx", "Table 7.xlsx", "Table 70.xlsx"]
            ),
        ),
        (
            file_steps.folder_sizes,
            "n_files size_bytes",
            [(2, 7), (2, 10)] + [(1, 5)] * 3,
        ),
        (file_steps.download_folders, "folder", [("10/asr_9900",)]),
    ],
}


@pytest.mark.parametrize(
    "delivery, job, columns, rows",
    [
        pytest.param(name, *case, id=f"{name}-{case[0].__name__}")
        for name, cases in WORKED_EXAMPLES.items()
        for case in cases
    ],
)
def test_job_returns_expected_rows(spark, request, delivery, job, columns, rows):
    assert_rows(
        job(spark, request.getfixturevalue(delivery)).select(columns.split()), rows
    )


def test_audits_reconcile_row_counts_and_enrollment_totals(spark, messy):
    def sum_job_output(job, expression: str) -> float:
        return job(spark, messy).selectExpr(f"sum({expression})").first()[0]

    net_change = sum_job_output(
        enrollment.adjust_enrollment,
        "IF(adm_tot IS NULL, 0, transfer_delta + adjustment_delta)",
    )
    assert sum_job_output(enrollment.ledger_audit, "effect") == pytest.approx(
        net_change
    )
    assert (
        sum_job_output(
            enrollment.transfer_balance, "int(n_unbalanced = 0 AND NOT conserved)"
        )
        == 0
    )

    component_sum_expr = "reported + backfilled + reassigned + transferred + added"
    assert (
        sum_job_output(
            enrollment.county_adm_bridge,
            f"int(abs({component_sum_expr} - adm) > 1e-9 * (1 + abs(adm)))",
        )
        == 0
    )

    n_rows = sum_job_output(enrollment.backfill_district_ids, "1")
    assert n_rows == sum_job_output(enrollment.clean_enrollment, "1") + sum_job_output(
        enrollment.ambiguous_district_names, "extra_rows"
    )
    known_keys_df = enrollment.county_rolling_adm(spark, messy).select(
        "state_id", "county_id", "school_year"
    )
    n_matched = (
        enrollment.county_year_totals(spark, messy)
        .join(known_keys_df, known_keys_df.columns)
        .groupBy()
        .sum("n_rows")
        .first()[0]
    )
    assert n_rows == n_matched + sum_job_output(enrollment.lost_enrollment, "1")


def test_rolling_average_per_grade_uses_row_based_window(spark, gapped):
    latest_year_df = enrollment.rolling_adm_by_grade(spark, gapped).filter("fy = 2019")
    assert_rows(
        latest_year_df.select("adm", "adm_calculated"),
        [(6.75, 12.5 / 3), (67.5, 125 / 3)] + [(0, 0)] * 13,
    )


def test_workbook_manifest_matches_folders_to_years_in_sort_order(spark, stores):
    result_df = files.build_workbook_manifest(
        spark, stores, school_years=[2001, 2002, 2003]
    )
    expected = [
        (2001, "enrollment/a/TABLE 7.xlsx", "ok"),
        (2002, None, "no_match"),
        (2003, None, "several_matches"),
    ]
    assert_rows(result_df.select("school_year", "path", "status"), expected)


def test_report_manifest_matches_by_position_and_breaks_year_ties_by_id(
    spark, tmp_path
):
    paths = [
        (10, "reports/9.pdf"),
        (10, "reports/10.pdf"),
        (10, "reports/B"),
        (10, "reports/old/1"),
        (11, "reports/1"),
    ]
    plan = [
        (8, 1, 10, 2020, 1, 2),
        (7, 1, 10, 2020, 3, 4),
        (9, 1, 10, 2019, 5, 6),
        (1, 1, 12, 2019, 1, 1),
    ]
    landing_dir = land(
        tmp_path,
        file_listing=[(*file, 1, LANDED_AT) for file in paths * 2],
        report_plan=plan,
    )
    expected = [
        (10, 1, "reports/10.pdf", 9, 2019, 5, 6, 3, 3, "ok"),
        (10, 2, "reports/9.pdf", 7, 2020, 3, 4, 3, 3, "ok"),
        (10, 3, "reports/B", 8, 2020, 1, 2, 3, 3, "ok"),
        (11, 0, None, None, None, None, None, 1, 0, "count_mismatch"),
    ]
    assert_rows(files.build_report_manifest(spark, landing_dir), expected)


def test_district_lineage_links_names_and_ids_within_a_state(spark, tmp_path):
    district_by_year = {
        2012: ("030", "a"),
        2013: ("030", "b"),
        2014: ("020", "b"),
        2015: ("020", "c"),
        2016: ("040", "020"),
    }
    rows = [
        make_sheet_rows(year, [make_district_cells(*id_and_name, 1)])[0]
        for year, id_and_name in district_by_year.items()
    ]
    landing_dir = land(
        tmp_path,
        sheet_rows=rows
        + make_sheet_rows(
            2012, [make_district_cells("010", "a", 1)], state_id=2, office_id=20
        ),
    )
    result_df = enrollment.district_lineage(spark, landing_dir).drop(
        "state_id", "district_id"
    )
    linked_rows = [(name, "020", 2, 3, 2012, 2015) for name in "abbc"]
    assert_rows(
        result_df,
        [
            *linked_rows,
            ("020", "040", 1, 1, 2016, 2016),
            ("a", "010", 1, 1, 2012, 2012),
        ],
    )


def test_layout_drift_breaks_ties_by_larger_width_and_skips_missing_years(
    spark, tmp_path
):
    widths = {2012: [16, 16, 17], 2015: [16, 17], 2016: [17], 2017: [3]}
    landing_dir = land(
        tmp_path,
        sheet_rows=[
            row
            for year in widths
            for row in make_sheet_rows(year, [[None] * n for n in widths[year]])
        ],
    )
    expected = [
        (10, 2012, 3, 16, 1, "without_id", None, None, False),
        (10, 2015, 2, 17, 1, "with_id", 2012, 16, True),
        (10, 2016, 1, 17, 0, "with_id", 2015, 17, False),
        (10, 2017, 1, 3, 0, "unknown", 2016, 17, True),
    ]
    assert_rows(enrollment.sheet_layout_drift(spark, landing_dir), expected)


def test_grade_total_check_allows_half_pupil_tolerance(spark, tmp_path):
    cases = [(14, "14.5"), (14, "14.6"), (13, "14"), (13, "12"), (13, "*"), (0, "99")]
    district_rows = [
        ["Ash", *["1"] * n_grades, *["<10"] * (14 - n_grades), total]
        for n_grades, total in cases
    ]
    result_df = enrollment.check_grade_totals(
        spark, land(tmp_path, sheet_rows=make_sheet_rows(2020, district_rows))
    )
    expected = [
        (7, 0, 0.6, "mismatch"),
        (8, 1, 1, "hidden_grades"),
        (9, 1, -1, "mismatch"),
        (10, 1, None, "no_total"),
    ]
    assert_rows(result_df.select("row_no", "n_missing", "gap", "problem"), expected)


def test_grand_total_check_uses_last_total_per_sheet(spark, tmp_path):
    grand_totals_by_year = {
        2012: [99, 20.5],
        2013: [20, 19.4],
        2014: [20, "*"],
        2015: [],
    }
    rows = []
    for year, totals in grand_totals_by_year.items():
        rows += make_sheet_rows(
            year,
            [make_district_cells("1", "Ash", 10)] * 2
            + [make_district_cells(None, "Grand Total", total) for total in totals],
        )
    result_df = enrollment.check_grand_totals(spark, land(tmp_path, sheet_rows=rows))
    expected = [
        (2012, 0.5, "ok"),
        (2013, -0.6, "mismatch"),
        (2014, None, "no_total"),
        (2015, None, "no_total"),
    ]
    assert_rows(result_df.select("school_year", "gap", "status"), expected)


def test_enrollment_jumps_flags_robust_z_scores_above_threshold(spark, tmp_path):
    # In 2013, median growth is 0 and the median absolute deviation is 2%, so the robust z-score
    # threshold of 3.5 corresponds to a 10.38% change. 2014 has too few counties to score.
    totals = {
        2012: [1000] * 7,
        2013: [897, 980, 990, 1000, 1010, 1020, 1104],
        2014: [900, 990, 1010, 9000],
    }
    rows_by_year = {
        year: [
            make_district_cells(f"{n}0", f"C{n}", total)
            for n, total in enumerate(totals[year], 1)
        ]
        for year in totals
    }
    landing_dir = land(
        tmp_path,
        sheet_rows=[
            row
            for year in rows_by_year
            for row in make_sheet_rows(year, rows_by_year[year])
        ],
    )
    assert collect_rows(enrollment.enrollment_jumps(spark, landing_dir)) == [
        (1, "07", 2013, 1104, 1000, pytest.approx(3.507352))
    ]
