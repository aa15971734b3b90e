"""Write, list and read plain files on shared storage from within Spark tasks.

Spark's built-in file sources would skip empty files and names that start with a dot or an underscore.
"""

from __future__ import annotations

import errno
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import zip_longest
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import project
from rollbook.operators.expansion import expand_rows
from rollbook.sources.archives import FileProcessor, iter_chunks, open_members
from rollbook.sources.folders import HadoopFolder

# Files are staged here and then moved, so that destination folders never contain partial files.
STAGING_FOLDER = "_drafts"

# These errors indicate an unusable path. Any other error fails the task so that Spark retries it.
PATH_ERRNOS = (errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG)

LOCATION_SCHEMA = pa.schema({"location": pa.string()})
FOLDER_SCHEMA = pa.schema({"folder": pa.string()})
LISTING_SCHEMA = pa.schema(
    [
        *LOCATION_SCHEMA,
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", "UTC")),
    ]
)


class _LandingZone:
    """Executor-side access to a landing folder. Locations are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._uri = HadoopFolder(spark, root).uri.replace("s3a://", "s3://", 1)

    @cached_property
    def files(self) -> fs.FileSystem:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        return fs.SubTreeFileSystem(root, filesystem)

    def entries(self, folder: str, recursive: bool = False) -> list[fs.FileInfo]:
        return self.files.get_file_info(
            fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        )

    def _holds(self, location: str, content: BinaryIO) -> bool:
        file_info = self.files.get_file_info(location)
        if file_info.type == fs.FileType.Directory:
            raise IsADirectoryError(errno.EISDIR, "a folder has this name", location)
        if not file_info.is_file:
            return False
        content.seek(0)
        with self.files.open_input_file(location) as existing:
            return all(
                old == new
                for old, new in zip_longest(iter_chunks(existing), iter_chunks(content))
            )

    def _put(self, location: str, content: BinaryIO) -> str:
        if not self._holds(location, content):
            staging_path = f"{STAGING_FOLDER}/{uuid.uuid4().hex}"
            self.files.create_dir(posixpath.dirname(location))
            self.files.create_dir(STAGING_FOLDER)
            content.seek(0)
            with self.files.open_output_stream(
                staging_path, compression=None
            ) as stream:
                stream.writelines(iter_chunks(content))
            self.files.move(staging_path, location)
        return location

    def land(self, name: str, content: BinaryIO) -> list[tuple]:
        """Write a file under its original name, falling back to a hash of the name if the path is unusable.

        For example, a name may be too long, or collide with a folder created by another download.
        """
        owner, year_folder, member = name.split("/", 2)
        if not {"", ".", ".."} & set(member.split("/")):
            try:
                return [(self._put(name, content),)]
            except OSError as error:
                if error.errno not in PATH_ERRNOS:
                    raise
        return [
            (
                self._put(
                    f"{owner}/{year_folder}/renamed-{hashlib.sha256(member.encode()).hexdigest()}",
                    content,
                ),
            )
        ]


def write_files(
    archives: DataFrame, files: DataFrame, root: str, owner: str = "office_id"
) -> DataFrame:
    """Extract ``files`` to ``<root>/<owner>/<path>`` and return each file's ``location``.

    Writes are lazy and happen when the result is evaluated. Existing files with identical content are
    skipped, so task retries and reruns are idempotent.
    """
    return open_members(
        archives,
        files,
        _LandingZone(files.sparkSession, root).land,
        LOCATION_SCHEMA,
        owner,
    )


def list_folders(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List every ``folder`` exactly ``depth`` levels below ``root``, distributing each level across tasks."""
    zone = _LandingZone(spark, root)

    def list_subfolders(parent: str) -> list[tuple]:
        return [
            (entry.path,)
            for entry in zone.entries(parent)
            if entry.type == fs.FileType.Directory
        ]

    folders = spark.sql("SELECT '' AS folder")
    for _ in range(depth):
        folders = expand_rows(folders, ["folder"], list_subfolders, FOLDER_SCHEMA)
        folders = folders.repartition(spark.sparkContext.defaultParallelism, "folder")
    return folders


def list_files(folders: DataFrame, root: str) -> DataFrame:
    """List the ``location``, ``size_bytes`` and ``modified_at`` of every file under each ``folder`` of ``root``."""
    zone = _LandingZone(folders.sparkSession, root)

    def list_recursively(folder: str) -> list[tuple]:
        return [
            (entry.path, entry.size, entry.mtime)
            for entry in zone.entries(folder, True)
            if entry.is_file
        ]

    return expand_rows(folders, ["folder"], list_recursively, LISTING_SCHEMA)


def open_files(
    files: DataFrame, root: str, step: FileProcessor, fields: pa.Schema
) -> DataFrame:
    """Apply ``step`` to the file at each ``location`` under ``root``, and add its output ``fields`` as columns."""
    zone = _LandingZone(files.sparkSession, root)

    def process_file(location: str) -> Iterator[tuple]:
        with zone.files.open_input_file(location) as stream:
            yield from step(location, stream)

    return expand_rows(
        project(files, "*", opened="location"), ["opened"], process_file, fields
    )
