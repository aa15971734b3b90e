"""Tests for wide-sheet recovery and suppressed-grade imputation. All data is synthetic, including extra columns and markers."""

import itertools
import random

import numpy as np
import pytest

from rollbook.enrollment.cleaning import GRADES
from rollbook.enrollment.layouts import SAMPLE_ROWS, infer_candidate_layouts
from rollbook.plans import enrollment
from rollbook.sources.tables import OutputTables
from tests.building import land, make_sheet_rows, read_table_rows
from tests.comparing import assert_rows


def make_valid_row(rng: random.Random, district_no: int) -> list[str]:
    scale = rng.choice([10, 100, 1000])
    grades = [rng.randint(scale, 2 * scale) for _ in GRADES]
    return [
        f"{district_no}0",
        f"Place {district_no} County",
        *map(str, grades),
        str(sum(grades)),
    ]


def add_noise_columns(
    rng: random.Random, cells: list, positions: list[int], width: int
) -> list:
    cells_by_position = dict(zip(positions, cells[-len(positions) :]))
    return [
        cells_by_position.get(position, str(rng.randint(1, 150)))
        for position in range(1, width + 1)
    ]


@pytest.mark.parametrize(
    "width, n_rows", [(18, 3), (21, 5), (24, 12), (30, 40), (45, 120)]
)
def test_layout_inference_tolerates_noise_columns_and_incorrect_totals(width, n_rows):
    n_recovered = 0
    for seed in range(20):
        rng = random.Random(seed)
        positions = [1, 2, *sorted(rng.sample(range(3, width + 1), 15))]
        rows = np.array(
            [
                add_noise_columns(rng, make_valid_row(rng, n), positions, width)
                for n in range(n_rows)
            ]
        )
        rows[:, 1] = "0"
        values = rows.astype(float)
        name_codes = np.outer(1 + np.arange(n_rows), np.arange(width) == 1)
        values[::7, positions[-1] - 1] += 90
        n_recovered += positions in infer_candidate_layouts(values, name_codes)
    assert n_recovered >= 19


def test_recovers_wide_sheet_blocks_and_quarantines_invalid_ones(spark, tmp_path):
    rng = random.Random(0)
    rows = [make_valid_row(rng, n) for n in range(1, 2 * SAMPLE_ROWS)]
    bad_total_row = [*rows[3][:-1], "7"]
    grand_total_row = ["", "Grand Total", *rows[0][2:]]
    # The extra code and note columns are equally plausible as id and name, but only the real ones appear in another year.
    ambiguous_rows = [
        [row[0], "9", f"note {row[0]}", *row[1:]]
        for row in [*rows[:3], bad_total_row, grand_total_row]
    ]
    rows_without_id = [
        add_noise_columns(rng, row, [1, *range(3, 10), *range(11, 19)], 19)
        for row in rows
    ]
    half_valid_block = [[*row, "x"] for row in (rows[0], bad_total_row)]
    folder = land(
        tmp_path,
        sheet_rows=[
            *make_sheet_rows(2012, rows[:4]),
            *make_sheet_rows(2013, [*ambiguous_rows, [None] * 25]),
            *make_sheet_rows(2014, rows_without_id + half_valid_block),
        ],
        key_rules=[(1, 1, "district_id", "place 2 county", "777")],
    )
    result_df = enrollment.recover_wide_sheets(spark, folder, folder)
    expected_districts = [
        ("010", rows[0], True),
        ("777", rows[1], True),
        ("030", rows[2], True),
        ("040", bad_total_row, False),
    ]
    assert_rows(
        result_df.filter("school_year = 2013"),
        [
            (
                10,
                2013,
                row_no,
                1,
                [1, *range(4, 20)],
                matches_layout,
                district_id,
                row[1].lower(),
                *map(float, row[2:]),
            )
            for row_no, (district_id, row, matches_layout) in enumerate(
                expected_districts, 6
            )
        ],
    )
    counts_2014_df = (
        result_df.filter("school_year = 2014")
        .groupBy("positions", "fits", "district_id")
        .count()
    )
    positions = [1, *range(3, 10), *range(11, 19)]
    assert_rows(
        counts_2014_df,
        [(positions, True, None, len(rows) - 1), (positions, True, "777", 1)],
    )
    quarantine_df = (
        OutputTables(spark, folder).table("recovered_districts").quarantine()
    )
    assert_rows(
        quarantine_df.select("cells", "reason"),
        [(cells, "no_valid_layout") for cells in [[None] * 25, *half_valid_block]],
    )


def test_recovers_every_sample_block_with_valid_layout(spark, data_dir):
    def matches_layout(cells: list, positions: tuple) -> bool:
        name, *raw_values = (
            (cells[position - 1] or "").strip(" \t").lower()
            for position in positions[-16:]
        )
        *grades, total = (
            float(text) if text.replace(".", "", 1).isdigit() else 0
            for text in raw_values
        )
        has_valid_name = (
            any("a" <= char <= "z" for char in name) and "grand total" not in name
        )
        return has_valid_name and total > 0 and abs(total - sum(grades)) <= 0.501

    folder, blocks = str(data_dir / "sf0.1"), {}
    for _, office, year, row_no, cells, _ in read_table_rows(folder, "sheet_rows"):
        if row_no > 5 and len(cells) > 17:
            blocks.setdefault((office, year), []).append(cells)
    layouts = [
        *itertools.combinations(range(1, 19), 17),
        *((1, *r) for r in itertools.combinations(range(2, 19), 15)),
    ]
    valid_layouts = {
        (*key, positions)
        for key, rows in blocks.items()
        for positions in layouts
        if 2 * sum(matches_layout(cells, positions) for cells in rows) > len(rows)
    }
    actual = (
        enrollment.recover_wide_sheets(spark, folder)
        .select("office_id", "school_year", "positions")
        .distinct()
    )
    actual = {
        (office, year, tuple(positions)) for office, year, positions in actual.collect()
    }
    assert (
        actual
        and actual <= valid_layouts
        and {row[:2] for row in actual} == {row[:2] for row in valid_layouts}
    )


def make_grade_row(name: str, grades: list, total: object) -> list:
    return [
        None if cell is None else str(cell)
        for cell in [name, *grades, *[None] * (14 - len(grades)), total]
    ]


def test_imputed_grades_match_hand_computed_values(spark, tmp_path):
    rows = [
        make_grade_row("Open", [100, 300, 100], 500),
        make_grade_row("One", [" * ", None, 5], 12),
        make_grade_row("Two", ["*", "*", 5], 45),
        make_grade_row("Capped", ["<4", "n/a", 5], 45),
        make_grade_row("Contradicted", ["<10", "", 5], 90),
        make_grade_row("Overdrawn", ["*", None, 5], 2),
        make_grade_row("Untotalled", ["*", None, 5], None),
    ]
    result_df = enrollment.fill_suppressed_grades(
        spark, land(tmp_path, sheet_rows=make_sheet_rows(2020, rows))
    )
    assert_rows(
        result_df.select(
            "name", "variable", "mark", "estimate", "meets_total", "determined"
        ),
        [
            ("one", "adm_k", "*", 7.0, True, True),
            ("two", "adm_k", "*", 10.0, True, False),
            ("two", "adm_1st", "*", 30.0, True, False),
            ("capped", "adm_k", "<4", 4.0, True, False),
            ("capped", "adm_1st", "n/a", 36.0, True, False),
            ("contradicted", "adm_k", "<10", 10.0, False, False),
            ("overdrawn", "adm_k", "*", 0.0, False, False),
            ("untotalled", "adm_k", "*", 5 * 100 / (100 + 300 + 130 + 11), None, False),
        ],
    )


def test_imputed_grades_match_reference_iterative_proportional_fitting(spark, tmp_path):
    rng = np.random.default_rng(0)
    true_counts = rng.integers(1, 30, size=(40, 14)).astype(float)
    is_suppressed = (true_counts < 10) | (rng.random(true_counts.shape) < 0.3)
    upper_bounds = np.where(true_counts < 10, 10, np.inf)
    raw_cells = np.where(
        is_suppressed, np.where(true_counts < 10, "<10", "*"), true_counts.astype(str)
    )
    rows = [
        make_grade_row(f"d{n}", list(cells), true_counts[n].sum())
        for n, cells in enumerate(raw_cells)
    ]
    rows.append(
        make_grade_row("Grand Total", list(true_counts.sum(axis=0)), true_counts.sum())
    )

    estimates = is_suppressed * np.where(is_suppressed, 0, true_counts).sum(axis=0)
    for axis in [0, 1] * 3000:
        marginals = np.minimum(estimates, upper_bounds).sum(axis=axis, keepdims=True)
        estimates = (
            estimates
            * (is_suppressed * true_counts).sum(axis=axis, keepdims=True)
            / marginals
        )
    result_rows = enrollment.fill_suppressed_grades(
        spark, land(tmp_path, sheet_rows=make_sheet_rows(2020, rows))
    ).collect()
    assert len(result_rows) == is_suppressed.sum() and all(
        row.meets_total for row in result_rows
    )
    for row in result_rows:
        cell_index = row.row_no - 6, GRADES.index(row.variable)
        assert row.estimate == pytest.approx(
            min(estimates[cell_index], upper_bounds[cell_index]), abs=0.02
        )
