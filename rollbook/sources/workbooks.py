"""Parse the first sheet of ``.xlsx`` workbooks into rows of text cells.

A workbook is a ZIP archive of XML parts. Elements are matched by local name, regardless of namespace.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.functions.text import CELL_PADDING
from rollbook.operators.screening import ValidationResult
from rollbook.sources.archives import ZIP_ERRORS, FileProcessor, iter_chunks

IS_WORKBOOK = "(endswith(lower(path), '.xlsx') OR endswith(lower(path), '.xls'))"

ROW_SCHEMA = pa.schema(
    {"row_no": pa.int32(), "cells": pa.list_(pa.string()), "reason": pa.string()}
)
WORKBOOK_ERRORS = (*ZIP_ERRORS, ElementTree.ParseError, LookupError)

# Workbooks up to this many chunks are read into memory, and sheets up to this many values are parsed only once.
BUFFERED_CHUNKS = 32
BUFFERED_VALUES = 200_000


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _read_relationships(workbook: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        workbook.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.get("Type", "").rpartition("/")[2]] = (
            target
        )
    return targets


def _extract_text(item: ElementTree.Element) -> str:
    """Return the text of a string item, concatenating rich text runs and ignoring phonetic hints."""
    fragments = []
    for child in item:
        if (tag := _strip_namespace(child.tag)) == "t":
            fragments.append(child.text or "")
        elif tag == "r":
            fragments.append(_extract_text(child))
    return "".join(fragments)


def _find_first_sheet(workbook: zipfile.ZipFile) -> tuple[str, list[str]]:
    """Return the path of the first sheet in tab order, and the workbook's shared strings."""
    workbook_path = (
        _read_relationships(workbook, "")["officeDocument"]
        if "_rels/.rels" in workbook.namelist()
        else "xl/workbook.xml"
    )
    targets = _read_relationships(workbook, workbook_path)
    first_sheet = ElementTree.fromstring(workbook.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    attributes = {
        _strip_namespace(name): value for name, value in first_sheet.attrib.items()
    }
    shared_strings = []
    if "sharedStrings" in targets:
        shared_strings = [
            _extract_text(item)
            for item in ElementTree.fromstring(
                workbook.read(targets["sharedStrings"])
            ).findall("{*}si")
        ]
    return targets[attributes["id"]], shared_strings


def _value(cell: ElementTree.Element, shared: list[str]) -> str:
    cell_type = cell.get("t")
    if cell_type != "e":
        for child in cell:
            tag = _strip_namespace(child.tag)
            if tag == "v" and child.text:
                return shared[int(child.text)] if cell_type == "s" else child.text
            if tag == "is":
                return _extract_text(child)
    return ""


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _iter_non_empty_rows(
    workbook: zipfile.ZipFile, skip_rows: int
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield the row number and values, keyed by column number, of each non-empty row after ``skip_rows``."""
    sheet_path, shared_strings = _find_first_sheet(workbook)
    row_no = 0
    for _, element in ElementTree.iterparse(workbook.open(sheet_path)):
        if not element.tag.endswith("row") or _strip_namespace(element.tag) != "row":
            continue
        row_no = int(element.get("r", row_no + 1))
        values, column = {}, 0
        for cell in element:
            column = (
                _parse_column_number(address)
                if (address := cell.get("r"))
                else column + 1
            )
            if value := _value(cell, shared_strings).strip(CELL_PADDING):
                values[column] = value
        element.clear()
        if values and row_no > skip_rows:
            yield row_no, values


def _parse_sheet_rows(name: str, content: BinaryIO, skip_rows: int) -> Iterator[tuple]:
    """Validate the whole sheet and compute its width in a first pass, so that a second pass can stream its rows."""
    if not name.lower().endswith(".xlsx"):
        yield None, None, (
            "legacy_format" if name.lower().endswith(".xls") else "not_a_workbook"
        )
        return
    head = b"".join(islice(iter_chunks(content), BUFFERED_CHUNKS))
    source = content if content.read(1) else io.BytesIO(head)
    buffered_rows, n_values, n_columns = [], 0, 0
    try:
        workbook = zipfile.ZipFile(source)
        for row_no, values in _iter_non_empty_rows(workbook, skip_rows):
            if row_no.bit_length() > 31:
                raise OverflowError("a row number is no 32-bit integer")
            n_values, n_columns = n_values + len(values), max(n_columns, *values)
            if n_values <= BUFFERED_VALUES:
                buffered_rows.append((row_no, values))
    except WORKBOOK_ERRORS:
        yield None, None, "unreadable"
        return
    for row_no, values in (
        buffered_rows
        if n_values <= BUFFERED_VALUES
        else _iter_non_empty_rows(workbook, skip_rows)
    ):
        if row_no != skip_rows + 1:
            yield row_no, list(map(values.get, range(1, n_columns + 1))), None


def read_workbooks(
    process_files: Callable[[FileProcessor, pa.Schema], DataFrame],
    labels: Sequence[str],
    skip_rows: int,
) -> ValidationResult:
    """Read the non-empty data rows with their file's ``labels``, skipping ``skip_rows`` title rows and the header.

    ``process_files`` applies a parser to every workbook, whether in an archive or a folder. Rows are padded to the
    width of their sheet. A workbook that cannot be read completely produces no rows and is quarantined.
    """
    rows = process_files(
        partial(_parse_sheet_rows, skip_rows=skip_rows), ROW_SCHEMA
    ).select(*labels, *ROW_SCHEMA.names)
    return ValidationResult(rows, columns=(*labels, "row_no", "cells"), evidence=labels)
