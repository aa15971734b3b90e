"""Generate synthetic, deliberately corrupted input tables for tests.

Names, IDs and amounts are drawn from small pools so that duplicates, key collisions and ties are common.
"""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone
from random import Random

from tests.building import (
    LANDED_AT,
    county,
    make_district_cells,
    make_reissue_rows,
    make_report_rows,
    make_sheet_rows,
    make_workbook,
    make_zip,
)

OFFICES = {9100: 9001, 9101: 9001, 9102: 9002}
SCHOOL_YEARS = (2014, 2015, 2016, 2018, 2019, 2020, 2024)
FISCAL_YEARS = (2017, 2018, 2020, 2021, 2022, 2026)

IDS = (
    "10",
    "010",
    " 20\t",
    "021",
    "030",
    "0",
    "1230",
    "04A",
    "985",
    "055",
    "",
    None,
    None,
)
NAMES = (
    "Alder County",
    "ALDER COUNTY",
    " Birch County\t",
    "Ébène County",
    "E\u0301bène County",
    "a county b county",
    "Cedar City",
    "010",
    "NA County",
    "🌲 County",
    "Grand Total",
    "Elm Special School District",
    " ",
    None,
)
COUNTIES = (
    "Alder",
    "ALDER",
    "Birch",
    "Birch ",
    "Birhc",
    "Ébène",
    "E\u0301bène",
    "a b county",
    "NA",
    "🌲",
    "🌳x",
    "State",
    'say "when", \\ or',
    "two\nlines",
    "two\r\nlines\r",
    "bare\rreturn",
    '"',
    '""',
    " ",
    "Statewide",
    "Min",
    "Max",
    "min",
    "County Area",
    "",
    None,
)
SHEET_FIGURES = (
    "1e2",
    "+7",
    "-3",
    ".5",
    "6.",
    " 8\t",
    "0",
    "1,234",
    "12d",
    "NaN",
    "1e999",
    "0x1p3",
    "9\n",
    "٣",
    "",
    None,
)
REPORT_FIGURES = (
    "$ 1,2 34.50",
    "-$7",
    "1e+03",
    "6\x0b5.25%",
    "0",
    "(12)",
    "n/a",
    "1d",
    "$",
    "7\xa0",
    "inf",
    " ",
    None,
)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = Random(seed)
    report_plan = [
        (
            9_000_000 + n,
            OFFICES[office],
            office,
            fy,
            *rng.choice([(1, 2), (1, 2), (1, 4), (2, 2), (3, 1)]),
        )
        for n, (office, fy) in enumerate(itertools.product(OFFICES, FISCAL_YEARS))
    ]
    tables = {
        "sheet_rows": [
            row
            for key in itertools.product(OFFICES, SCHOOL_YEARS[1:])
            for row in _generate_sheet_rows(rng, *key)
        ],
        "sheet_reissues": _generate_reissues(rng),
        "zip_archives": _generate_archives(rng),
        "file_listing": _generate_listing(rng),
        "report_plan": report_plan,
        "report_rows": _generate_report_rows(
            rng, [entry[0] for entry in report_plan[1:]] + [9_999_999]
        ),
        "report_fragments": _generate_fragments(
            rng, [entry[0] for entry in report_plan[:4]] + [9_999_999]
        ),
        **_generate_rules(rng),
    }
    for name, rows in _generate_state_with_unrecorded_transfers().items():
        tables[name] += rows
    return tables


def _generate_sheet_rows(rng: Random, office: int, year: int) -> list[tuple]:
    """Generate rows that land around the year-end late-arrival cutoff, some exactly one day apart."""
    rows = []
    for row_no in range(1, rng.choice([4, 7, 25, 25, 25, 25])):
        values = [
            rng.choice(SHEET_FIGURES) if rng.random() < 0.2 else str(rng.randint(1, 9))
            for _ in range(14)
        ]
        total = (
            rng.choice(SHEET_FIGURES)
            if rng.random() < 0.25
            else str(rng.randint(100, 160) / 2)
        )
        cells = [
            "extra",
            rng.choice(IDS),
            rng.choice([*NAMES, f"Once {year} {row_no}"]),
            *values,
            total,
        ]
        delay = timedelta(
            hours=rng.choice([-1, 0, 24, 48, 96, 121]),
            microseconds=rng.choice([0, 0, 1]),
        )
        landed_at = datetime(year + 2, 1, 1, tzinfo=timezone.utc) + delay
        rows.append(
            (
                OFFICES[office],
                office,
                year,
                row_no,
                cells[rng.choice([0, 1, 1, 1, 1, 2, 2, 3, 18]) :],
                landed_at,
            )
        )
    return rows


def _generate_reissues(rng: Random) -> list[tuple]:
    editions = [
        (9100, 2014, 2),
        (9100, 2016, 2),
        (9100, 2016, 4),
        (9101, 2019, 3),
        (9101, 2024, 2),
        (9101, 2020, 2),
    ]
    rows = [
        row
        for office, year, edition in editions
        for row in make_reissue_rows(edition, _generate_sheet_rows(rng, office, year))
    ]
    title_only_row = (9001, 9101, 2020, 3, 1, ["Withdrawn"], LANDED_AT)
    return [*rows, *rng.sample(rows, 20), title_only_row]


def _generate_rules(rng: Random) -> dict[str, list[tuple]]:
    ids = ("010", "020", "021", "030", "985", "10", "777")
    key_rules = [
        ("district_id", "alder county", "012"),
        ("district_id", "alder county", "990"),
        ("district_id", "Cedar City", "7"),
        ("county_id", "985", "01"),
        ("county_id", "985", "02"),
        ("county_id", "021", "02"),
        ("crosswalk", "alder county", "010"),
        ("crosswalk", "state", "987"),
        ("crosswalk", "Birch County", ""),
    ]

    def sample_state_year() -> tuple:
        return rng.choice([9001, 9002]), rng.choice(SCHOOL_YEARS[:4])

    return {
        "key_rules": [
            (9_000_100 - n, 9001, *rule) for n, rule in enumerate(reversed(key_rules))
        ],
        "pupil_transfers": [
            (
                9_000_000 + n,
                *sample_state_year(),
                rng.choice(ids),
                rng.choice(ids),
                rng.choice([0.0, 4.0, 7.5, -2.0]),
            )
            for n in range(40)
        ],
        "pupil_adjustments": [
            (
                9_000_000 + n,
                state,
                rng.randint(0, 2),
                rng.randint(0, 1),
                rng.choice(ids),
                year,
                n % 7 - 2.0,
            )
            for n, (state, year) in enumerate(sample_state_year() for _ in range(120))
        ],
    }


def _generate_report_cells(rng: Random) -> list[str | None]:
    values = (
        (
            rng.choice(REPORT_FIGURES)
            if rng.random() < 0.1
            else f"${rng.randint(1, 400):,}"
        )
        for _ in range(11)
    )
    cells = [rng.choice(COUNTIES), *values]
    cells[8] = rng.choice([cells[8], cells[8], "0", "0.4", "100.5"])
    cells[10], cells[11] = rng.choice(["1%", "2%", "3%", None]), rng.choice(
        ["1%", "2%", None]
    )
    return cells


def _generate_report_rows(rng: Random, report_ids: list[int]) -> list[tuple]:
    rows = []
    for report_id, page in itertools.product(report_ids, (1, 2, 3)):
        lines = [
            _generate_report_cells(rng)[: rng.choice([12] * 9 + [11, 0])]
            for _ in range(rng.choice([0, 14, 25]))
        ]
        rows += make_report_rows(
            report_id,
            lines + lines[:2],
            page,
            LANDED_AT + timedelta(days=rng.randint(0, 9)),
        )
    return rows


def _generate_fragments(rng: Random, report_ids: list[int]) -> list[tuple]:
    """Generate page fragments with baseline jitter, split, missing and duplicate cells, and touching columns."""
    rows = []
    for report_id, page in itertools.product(report_ids, (1, 2, 3)):
        rows.append((report_id, page, 0.0, 900.0, 5.0, "A title across every column"))
        for line in range(8):
            cells = _generate_report_cells(rng)[: rng.choice([12, 12, 12, 6, 5])]
            for column, text in enumerate(cells):
                x0 = 50.0 * column
                y = 20 + 6.25 * line + rng.choice([0, 2, 2, 4])
                width = 50.0 if (page, line, column) == (2, 0, 3) else 30.0
                rows += [(report_id, page, x0, x0 + width, y, text)] * rng.choice(
                    [1, 1, 2]
                )
                if rng.random() < 0.1:
                    rows.append(
                        (report_id, page, x0 + rng.choice([0, 30]), x0 + 30.0, y, "0")
                    )
    rng.shuffle(rows)
    return rows


def _generate_listing(rng: Random) -> list[tuple]:
    filenames = (
        "Table 7.xlsx",
        "TABLE 70.xlsx",
        "Table_7.xlsx",
        "~$table 7.xlsx",
        "notes.txt",
        "",
    )
    subdirs = ("", "", "", "table 7/", "Édition/", "b/old/", "/")
    paths = [
        (9100, "enrollment/loose.xlsx"),
        (9100, "Enrollment/asr_1112/Table 7.xlsx"),
        (9100, "reports"),
    ]
    for office, n_years, n_reports in [
        (9100, 13, 6),
        (9101, 13, 5),
        (9102, 4, 0),
        (9103, 0, 2),
    ]:
        for year, _ in itertools.product(range(12, 12 + n_years), range(2)):
            subdir = "" if office == 9100 else rng.choice(subdirs)
            paths.append(
                (
                    office,
                    f"enrollment/asr_{year - 1}{year}/{subdir}{rng.choice(filenames)}",
                )
            )
        paths += [
            (office, f"reports/{name}.pdf")
            for name in ("10", "9", "Z", "a", "～", "🌲")[:n_reports]
        ]
        paths.append((office, "reports/old/1.pdf"))
    entries = paths + rng.sample(paths, 25)
    return [
        (
            *entry,
            rng.choice([None, 0, 5]),
            LANDED_AT + timedelta(days=rng.randint(0, 1)),
        )
        for entry in entries
    ]


def _generate_archives(rng: Random) -> list[tuple]:
    def make_xlsx(year: int) -> bytes:
        lines = [
            make_district_cells("10", "Alder County", rng.randint(50, 90)),
            make_district_cells("20", "Birch County", year - 1990),
        ]
        return make_workbook({5: ["heading"] * 17, **dict(enumerate(lines, 6))})

    downloads = [
        (
            2014,
            make_zip(
                [
                    ("Table 7.xlsx", make_xlsx(2014)),
                    ("notes", "old"),
                    ("only old.txt", ""),
                    ("_contents.txt", "x"),
                ]
            ),
        ),
        (
            2014,
            make_zip(
                [
                    ("Table 7.xlsx", b"first"),
                    ("Table 7.xlsx", make_xlsx(2014)),
                    ("data.gz", "not packed"),
                ]
            ),
        ),
        (
            2015,
            make_zip(
                [
                    ("[a] é/", ""),
                    ("[a] é/TABLE 7A.XLSX", make_xlsx(2015)),
                    ("Table 7 draft.xlsx", make_xlsx(2015)),
                ]
            ),
        ),
        (
            2015,
            make_zip(
                [("[a] é/old/Table 7.xlsx", make_xlsx(2015)), ("b/c/d.txt", "deep")]
            ),
        ),
        (2016, make_zip([("Table 7.xlsx", make_xlsx(2016)), ("empty folder/", "")])),
        (2016, make_zip([("Table 7.xlsx", make_xlsx(2016))])[:-30]),
        (2016, make_zip([("Table 7.xlsx", make_xlsx(2016)), ("../escape.txt", "x")])),
        (2016, make_zip([("Table 7.xlsx", make_xlsx(2016)), ("/absolute.txt", "x")])),
        (
            2016,
            make_zip(
                [("Table 7.xlsx", make_xlsx(2016)), ("sum.txt", "checksum")]
            ).replace(b"checksum", b"CHECKSUM"),
        ),
        (
            2017,
            make_zip(
                [("Table 7.xlsx", make_xlsx(2017)), ("Table 70.xlsx", make_xlsx(2017))]
            ),
        ),
        (2018, make_zip([("Table 7.xls", make_xlsx(2018))])),
        (2019, make_zip([("Table 7.xlsx", "not a workbook")])),
        (
            2020,
            make_zip(
                [
                    ("a", "file"),
                    ("a/b", "below it"),
                    ("./c", "dot"),
                    ("d//e", "gap"),
                    ("f" * 300, "long"),
                ]
            ),
        ),
        (2021, None),
        (2022, make_zip([])),
        (2023, make_zip([("table 7.txt", "prose")])),
    ]
    downloads += [downloads[4], downloads[2], downloads[2]]
    return [
        (
            9_000_100 - n,
            9002,
            9102,
            year,
            LANDED_AT + timedelta(days=min(n, len(downloads) - 2)),
            content,
        )
        for n, (year, content) in enumerate(downloads)
    ]


def _generate_state_with_unrecorded_transfers() -> dict[str, list[tuple]]:
    """Generate a state where two counties are overstated and two understated by equal amounts each year."""
    error_signs = {"Oak": 1, "Pine": 1, "Rowan": -1, "Yew": -1, "Willow": 0}
    lines = [
        make_district_cells(f"{n}0", f"{name} County", 100 * n)
        for n, name in enumerate(error_signs, 1)
    ]
    years = range(2017, 2022)
    published = {
        fy: [
            county(name, 100 * n + error_signs[name] * (fy - 2013))
            for n, name in enumerate(error_signs, 1)
        ]
        for fy in years
    }
    return {
        "sheet_rows": [
            row
            for year in range(2013, 2020)
            for row in make_sheet_rows(year, lines, 9003, 9104)
        ],
        "report_plan": [(9_100_000 + fy, 9003, 9104, fy, 1, 1) for fy in years],
        "report_rows": [
            row
            for fy in years
            for row in make_report_rows(9_100_000 + fy, published[fy])
        ],
    }
