"""Read downloaded ZIP archives.

A first pass validates each archive and collects file metadata. Jobs filter that metadata, and a second pass opens
only the selected files. Both passes stream each file, so files can be any size and their contents are never shuffled.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.functions.paths import year_folder
from rollbook.functions.windows import over
from rollbook.operators.columns import aggregate, project
from rollbook.operators.expansion import expand_rows
from rollbook.operators.joins import MAX_BROADCAST_ROWS
from rollbook.operators.screening import ValidationResult
from rollbook.operators.waves import process_in_batches

ARCHIVE_COLUMNS = ("archive_id", "state_id", "office_id", "school_year", "landed_at")
FILE_COLUMNS = (
    "office_id",
    "path",
    "state_id",
    "school_year",
    "archive_id",
    "size_bytes",
    "sha256",
)

MEMBER_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "reason": pa.string(),
    }
)

# Exceptions the standard library raises for truncated, corrupt or encrypted ZIP data, or unsupported compression.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
MEMBER_SIGNATURE = b"PK\x03\x04"
CHUNK_BYTES = 1024 * 1024

# Takes a file's name and byte stream, and returns output rows.
FileProcessor = Callable[[str, BinaryIO], Iterable[tuple]]


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(partial(stream.read, CHUNK_BYTES), b"")


def _compute_size_and_digest(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    with archive.open(entry) as member:
        for chunk in iter_chunks(member):
            size += len(chunk)
            digest.update(chunk)
    return size, digest.hexdigest()


def _make_placeholder_rows(reason: str | None) -> list[tuple]:
    return [(None, None, None, None, reason)]


def _read_members(folder: str, content: bytes | None) -> list[tuple]:
    if content is None:
        return _make_placeholder_rows("missing")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        sizes_and_digests = [
            _compute_size_and_digest(archive, entry) for entry in archive.infolist()
        ]
    except ZIP_ERRORS:
        return _make_placeholder_rows("unreadable")
    # A workbook is itself a ZIP. In a truncated archive, its central directory can be mistaken for the archive's.
    if content.startswith(MEMBER_SIGNATURE) and all(
        entry.header_offset for entry in archive.infolist()
    ):
        return _make_placeholder_rows("unreadable")
    if any(
        name.startswith("/") or ".." in name.split("/") for name in archive.namelist()
    ):
        return _make_placeholder_rows("unsafe_name")
    files = [
        (index, name)
        for index, name in enumerate(archive.namelist())
        if not name.endswith("/")
    ]
    return [
        (index, f"{folder}/{name}", *sizes_and_digests[index], None)
        for index, name in files
    ] or _make_placeholder_rows(None)


def expand_archives(archives: DataFrame) -> DataFrame:
    """List the files in each archive with their size, SHA-256 and ``path`` under the school year folder.

    An empty or invalid archive produces a single row with a null path, plus a ``reason`` if it is
    invalid. Each archive is accepted or rejected as a whole.
    """
    with_folder = project(archives, "*", year_folder=year_folder("school_year"))
    return expand_rows(
        with_folder, ["year_folder", "content"], _read_members, MEMBER_SCHEMA
    )


def get_latest_files(archives: DataFrame) -> ValidationResult:
    """Return the most recently downloaded file for each office and path. Invalid archives are quarantined."""
    members = expand_archives(archives).filter("path IS NOT NULL OR reason IS NOT NULL")
    with_dedup_key = project(members, "*", slot="coalesce(path, string(archive_id))")
    # Spark limits each group to its first row before the shuffle, so heavily duplicated keys stay cheap.
    recency_window = over(
        ["office_id", "slot"], "landed_at DESC, archive_id DESC, member_no DESC"
    )
    latest = project(
        with_dedup_key, "*", recency=f"row_number() {recency_window}"
    ).filter("recency = 1")
    return ValidationResult(
        latest.drop("slot", "recency"), (*FILE_COLUMNS, "member_no"), ARCHIVE_COLUMNS
    )


def open_members(
    archives: DataFrame,
    files: DataFrame,
    step: FileProcessor,
    fields: pa.Schema,
    owner: str = "office_id",
) -> DataFrame:
    """Apply ``step`` to each of ``files``, returning the archive's columns, the ``path`` and the output ``fields``.

    ``files`` are materialized rows of ``expand_archives``. ``step`` receives each file's name as ``<owner>/<path>``.
    The archives are never shuffled: member indexes are broadcast to them, in batches if there are many.
    """

    def process_archive(
        owner_name: str, folder: str, content: bytes, member_indexes: list[int]
    ) -> Iterator[tuple]:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in map(archive.infolist().__getitem__, sorted(member_indexes)):
            path = f"{folder}/{entry.filename}"
            with archive.open(entry) as member:
                yield from (
                    (path, *row) for row in step(f"{owner_name}/{path}", member)
                )

    def process_batch(batch_archives: DataFrame, batch_members: DataFrame) -> DataFrame:
        members_by_archive = aggregate(
            batch_members.groupBy("archive_id"), numbers="collect_list(member_no)"
        )
        selected_archives = batch_archives.join(
            members_by_archive.hint("broadcast"), "archive_id"
        )
        with_path_parts = project(
            selected_archives,
            "*",
            owner=f"string({owner})",
            year_folder=year_folder("school_year"),
        )
        output_schema = fields.insert(0, pa.field("path", pa.string()))
        return expand_rows(
            with_path_parts,
            ["owner", "year_folder", "content", "numbers"],
            process_archive,
            output_schema,
        )

    return process_in_batches(
        archives,
        files.select("archive_id", "member_no"),
        "archive_id",
        process_batch,
        MAX_BROADCAST_ROWS,
    )
