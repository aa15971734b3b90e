"""Builders for small input datasets. All names and numbers that the tests pass in are synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.sources.inputs import SCHEMAS

LANDED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
}


def land(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each given table. Other tables are created empty if they do not exist."""
    for name, ddl in SCHEMAS.items():
        table_folder = Path(folder) / f"{name}.parquet"
        if name in tables or not table_folder.exists():
            table_folder.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            )
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in tables.get(name, ())], schema
            )
            pq.write_table(
                table,
                table_folder / f"part-{len(list(table_folder.iterdir())):03}.parquet",
            )
    return str(folder)


def read_table_rows(folder: str | Path, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()
    ]


def copy_delivery(source: str | Path, folder: Path, **replaced: Sequence[tuple]) -> str:
    """Copy the tables in ``source`` to ``folder``, overriding those given in ``replaced``."""
    return land(
        folder, **({name: read_table_rows(source, name) for name in SCHEMAS} | replaced)
    )


def make_district_cells(
    district_id: str | None, name: str | None, total: object
) -> list[str | None]:
    """Build the cells of a sheet row with blank grades, using the narrow layout if there is no id."""
    cells = [name, *[None] * 14, None if total is None else str(total)]
    return cells if district_id is None else [district_id, *cells]


def make_sheet_rows(
    school_year: int,
    rows: Iterable[list],
    state_id=1,
    office_id=10,
    landed_at=LANDED_AT,
) -> list[tuple]:
    return [
        (state_id, office_id, school_year, row_no, cells, landed_at)
        for row_no, cells in enumerate(rows, 6)
    ]


def make_reissue_rows(edition: int, rows: Iterable[tuple]) -> list[tuple]:
    return [(*row[:3], edition, *row[3:]) for row in rows]


def county(
    name: str | None, adm: object = None, rev_pp: object = None
) -> list[str | None]:
    """Build the cells of a county report row, leaving all but the given values null."""
    cells = [name, rev_pp, *[None] * 6, adm, *[None] * 3]
    return [None if cell is None else str(cell) for cell in cells]


def make_report_rows(
    report_id: int, rows: Iterable[list], page=1, landed_at=LANDED_AT
) -> list[tuple]:
    return [
        (report_id, page, row_no, cells, landed_at)
        for row_no, cells in enumerate(rows, 1)
    ]


def make_zip(members: Iterable[tuple[str, bytes | str]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build a workbook whose first worksheet, stored second in the archive, has the given ``<row>`` elements."""
    rel_template = '<Relationship Id="{}" Type="urn:test/{}" Target="{}"/>'
    relationships = [
        rel_template.format("notes", "worksheet", "sheets/a.xml"),
        rel_template.format("data", "worksheet", "/book/sheets/b.xml"),
        rel_template.format("texts", "sharedStrings", "../texts.xml"),
    ]
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="data"/><sheet name="Notes" sheetId="1" r:id="notes"/>'
    parts = {
        "_rels/.rels": f"<Relationships>{rel_template.format('main', 'officeDocument', 'book/main.xml')}</Relationships>",
        "book/main.xml": f'<workbook xmlns="urn:test" xmlns:r="urn:links"><sheets>{sheets_xml}</sheets></workbook>',
        "book/_rels/main.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "book/sheets/a.xml": '<worksheet><sheetData><row r="9"><c r="A9"><v>0</v></c></row></sheetData></worksheet>',
        "book/sheets/b.xml": f'<worksheet xmlns="urn:test"><sheetData>{sheet_data}</sheetData></worksheet>',
        "texts.xml": f'<sst xmlns="urn:test">{shared_strings}</sst>',
    }
    return make_zip(parts.items())


def make_workbook(rows: dict[int, list]) -> bytes:
    """Build a workbook from a mapping of row number to text cells."""
    cell_template = '<c r="{}{}" t="inlineStr"><is><t>{}</t></is></c>'
    xml_rows = []
    for row_no, cells in sorted(rows.items()):
        xml_cells = (
            cell_template.format(chr(ord("A") + n), row_no, escape(text))
            for n, text in enumerate(cells)
            if text
        )
        xml_rows.append(f'<row r="{row_no}">{"".join(xml_cells)}</row>')
    return make_workbook_from_xml("".join(xml_rows))
