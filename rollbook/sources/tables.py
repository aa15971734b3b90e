"""Store results as versioned Parquet tables.

Each write goes to a new folder ``<table>/_versions/commit=<n>`` and is committed only when a small manifest
is written next to its data files. As a result, a rerun replaces a table atomically, an interrupted job never
leaves one partially written, a job can read the table it is about to replace, and no files need to be deleted.
A table supports only one writer at a time.

Parquet readers skip names that start with an underscore, so reading a table's root folder cannot mix
versions. External tools should read the folder returned by ``Table.current_folder``.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.functions.text import comma_separated
from rollbook.operators.columns import aggregate, assign, project
from rollbook.operators.joins import prefilter_by_keys
from rollbook.operators.screening import ValidationResult
from rollbook.session import materialize, get_shared_folder
from rollbook.sources.folders import HadoopFolder

VERSIONS_FOLDER = "_versions"
COMMIT_PREFIX = "commit="
MANIFEST_NAME = "_manifest.json"

# Session config key for the number of buckets used when a table is created or fully replaced.
BUCKETS_SETTING = "spark.rollbook.buckets"
DEFAULT_BUCKETS = 8


@dataclass(frozen=True)
class Manifest:
    """Table metadata as of one commit. ``folders`` lists, for each bucket, the commits that contain its rows."""

    version: int
    schema: dict
    columns: list[str]
    label: str | None = None
    bucket: str | None = None
    folders: list[list[int]] = field(default_factory=list)
    evidence: list[str] | None = None
    quarantine_folders: list[int] = field(default_factory=list)


class CommitLog:
    """Manage the numbered commit folders of one table."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self.root = f"{self.location}/{VERSIONS_FOLDER}"
        self._folder = HadoopFolder(spark, self.root)

    def _numbers(self) -> list[int]:
        names = [
            name for name in self._folder.names() if name.startswith(COMMIT_PREFIX)
        ]
        return sorted(int(name.removeprefix(COMMIT_PREFIX)) for name in names)

    def path(self, version: int) -> str:
        return f"{self.root}/{COMMIT_PREFIX}{version}"

    def next_number(self) -> int:
        """Return the next version number not used by any commit, complete or incomplete."""
        return max(self._numbers(), default=0) + 1

    def finish(self, manifest: Manifest) -> None:
        self._folder.create_text(
            f"{COMMIT_PREFIX}{manifest.version}/{MANIFEST_NAME}",
            json.dumps(asdict(manifest)),
        )

    def latest(self) -> Manifest | None:
        """Return the manifest of the latest completed commit, if any."""
        for version in reversed(self._numbers()):
            manifest_path = f"{COMMIT_PREFIX}{version}/{MANIFEST_NAME}"
            if self._folder.has(manifest_path):
                return Manifest(**json.loads(self._folder.read_text(manifest_path)))
        return None

    def superseded(self) -> list[str]:
        """Return older folders that the current version no longer references, for a retention policy to expire."""
        if (manifest := self.latest()) is None:
            return []
        referenced = set(manifest.quarantine_folders).union(*manifest.folders)
        return [
            self.path(version)
            for version in self._numbers()
            if version not in referenced and version < manifest.version
        ]


class Table:
    """A versioned Parquet table, including the rows quarantined by the step that produced it.

    Each write accepts a ``label`` that identifies its input, such as a micro-batch. A restarted job can
    check the table's label to detect a write that is already committed. An instance sees a snapshot of
    the table taken on first access, plus its own writes.

    Rows are bucketed by a hash of the ``bucket_by`` columns, which default to the key and must be determined by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._key = list(key)
        self._partition_by = list(partition_by)
        self._bucket_by = list(bucket_by or key)
        self.commits = CommitLog(spark, location)

    @cached_property
    def _manifest(self) -> Manifest | None:
        return self.commits.latest()

    @property
    def exists(self) -> bool:
        return self._manifest is not None

    @property
    def label(self) -> str | None:
        return self._manifest.label if self._manifest else None

    @property
    def version(self) -> int:
        """The version of the latest completed commit, or 0 if there is none."""
        return self._manifest.version if self._manifest else 0

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._rows(range(len(self._required_manifest().folders)))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Prefilter by the ``bucket_by`` values in the materialized ``keys_df``, reading only the matching buckets."""
        return prefilter_by_keys(
            self._rows(self._buckets_of(keys_df)), keys_df, self._bucket_by
        )

    def quarantine(self) -> DataFrame:
        """Return the input rows rejected while building the table, with their ``reason``."""
        manifest = self._required_manifest()
        if manifest.evidence is None:
            raise ValueError(f"{self.commits.location} has no quarantine")
        return (
            self._scan(manifest.quarantine_folders)
            .filter("quarantined")
            .selectExpr(*manifest.evidence, "reason")
        )

    def current_folder(self) -> str:
        """Return a plain Parquet folder containing each current row exactly once, compacting the table if needed."""
        manifest = self._required_manifest()
        if set(manifest.quarantine_folders).union(*manifest.folders) != {
            manifest.version
        }:
            quarantined = (
                self.read().limit(0) if manifest.evidence is None else self.quarantine()
            )
            empty_manifest = replace(
                manifest, folders=[[] for _ in manifest.folders], quarantine_folders=[]
            )
            self._add(
                self.read().unionByName(quarantined, allowMissingColumns=True),
                empty_manifest,
            )
        return self.commits.path(self.version) + (
            "" if manifest.evidence is None else "/quarantined=false"
        )

    def replace(
        self, data: DataFrame | ValidationResult, label: str | None = None
    ) -> Table:
        """Overwrite the table with ``data``."""
        df = _to_storage_rows(data)
        bucket_expr = None
        n_buckets = 1
        if self._bucket_by:
            # Cast to the stored types, because equal values only hash the same when their types match.
            hash_inputs = comma_separated(
                f"CAST({column} AS {dict(df.dtypes)[column]})"
                for column in self._bucket_by
            )
            n_buckets = int(self._spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            bucket_expr = f"int(pmod(xxhash64({hash_inputs}), {n_buckets}))"
        evidence = list(data.evidence) if isinstance(data, ValidationResult) else None
        empty_manifest = Manifest(
            0,
            df.schema.jsonValue(),
            list(data.columns),
            label,
            bucket_expr,
            [[]] * n_buckets,
            evidence,
        )
        return self._add(df, empty_manifest)

    def append(
        self, data: DataFrame | ValidationResult, label: str | None = None
    ) -> Table:
        """Append ``data``, creating the table if it does not exist."""
        if not self.exists:
            return self.replace(data, label)
        return self._add(_to_storage_rows(data), replace(self._manifest, label=label))

    def upsert(
        self,
        updates: DataFrame,
        deletes: DataFrame | None = None,
        label: str | None = None,
    ) -> Table:
        """Delete the keys in ``deletes``, then upsert ``updates`` by key, in a single commit.

        Only the affected buckets are read and rewritten.
        """
        if not self._key:
            raise ValueError(f"{self.commits.location} needs a key to be upserted")
        if (manifest := self._manifest) is None:
            return self.replace(updates, label)
        changes = project(updates, *manifest.columns, _stays="true")
        if deletes is not None:
            delete_keys = deletes.select(*dict.fromkeys(self._key + self._bucket_by))
            changes = changes.unionByName(delete_keys, allowMissingColumns=True)
        changes = materialize(changes)

        affected_buckets = self._buckets_of(changes)
        unchanged = self._rows(affected_buckets).join(changes, self._key, "left_anti")
        version = self._write(
            unchanged.unionByName(changes.filter("_stays").drop("_stays")), manifest
        )
        folders = [
            [version] if bucket in affected_buckets else versions
            for bucket, versions in enumerate(manifest.folders)
        ]
        return self._finish(
            replace(manifest, version=version, folders=folders, label=label)
        )

    def _buckets_of(self, df: DataFrame) -> set[int]:
        return set(
            aggregate(
                df, buckets=f"collect_set({self._required_manifest().bucket or 0})"
            )
            .first()
            .buckets
        )

    def _rows(self, buckets: Iterable[int]) -> DataFrame:
        manifest = self._manifest
        n_buckets = len(self._manifest.folders)
        partitions = [
            (version, bucket)
            for bucket in buckets
            for version in manifest.folders[bucket]
        ]
        partition_id_expr = (
            f"bigint(commit) * {n_buckets} + {'key_bucket' if manifest.bucket else 0}"
        )
        partition_ids = comma_separated(
            [-1, *(version * n_buckets + bucket for version, bucket in partitions)]
        )
        df = self._scan({version for version, _ in partitions}).filter(
            f"{partition_id_expr} IN ({partition_ids})"
        )
        accepted = df if manifest.evidence is None else df.filter("NOT quarantined")
        return accepted.selectExpr(*(f"`{column}`" for column in manifest.columns))

    def _scan(self, versions: Iterable[int]) -> DataFrame:
        schema = StructType.fromJson(self._manifest.schema).add("commit", "integer")
        schema.add("key_bucket", "integer").add("quarantined", "boolean")
        reader = self._spark.read.schema(schema).option("basePath", self.commits.root)
        return reader.parquet(
            *map(self.commits.path, sorted(versions) or [self.version])
        )

    def _add(self, df: DataFrame, manifest: Manifest) -> Table:
        version = self._write(df, manifest)
        folders = [[*versions, version] for versions in manifest.folders]
        quarantine_folders = (
            [] if manifest.evidence is None else [*manifest.quarantine_folders, version]
        )
        return self._finish(
            replace(
                manifest,
                version=version,
                folders=folders,
                quarantine_folders=quarantine_folders,
            )
        )

    def _write(self, df: DataFrame, manifest: Manifest) -> int:
        """Write a new version, rebalancing first so that tasks do not each leave a small file in every partition."""
        partition_columns = list(self._partition_by)
        if manifest.bucket:
            df = assign(df, key_bucket=manifest.bucket)
            partition_columns = [*partition_columns, "key_bucket"]
        if partition_columns:
            df = df.hint("rebalance", *partition_columns)
        if manifest.evidence is not None:
            df = assign(
                df,
                quarantined="reason IS NOT NULL" if "reason" in df.columns else "false",
            )
            partition_columns = ["quarantined", *partition_columns]
        version = self.commits.next_number()
        df.write.parquet(
            self.commits.path(version), partitionBy=partition_columns or None
        )
        return version

    def _finish(self, manifest: Manifest) -> Table:
        self.commits.finish(manifest)
        self._manifest = manifest
        return self

    def _required_manifest(self) -> Manifest:
        if self._manifest is None:
            raise FileNotFoundError(
                f"no table has been written at {self.commits.location}"
            )
        return self._manifest


def _to_storage_rows(data: DataFrame | ValidationResult) -> DataFrame:
    if isinstance(data, ValidationResult):
        return data.rows.selectExpr(
            *dict.fromkeys([*data.columns, *data.evidence, "reason"])
        )
    return data


class OutputTables:
    """A job's output tables, stored under ``folder``. Defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_folder(spark)}/rollbook-{uuid.uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.path(name), key, partition_by, bucket_by)

    def publish(
        self,
        name: str,
        data: DataFrame | ValidationResult,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``data`` and read it back."""
        return self.table(name, partition_by=partition_by).replace(data).read()


class ResumableStages:
    """Persist each stage of a job as a table, so that the job can resume after an interruption.

    A stage is skipped if its table was committed from sources with the same ``fingerprints``. The mapping initially
    holds the input fingerprints, and each stage adds its own.
    """

    def __init__(self, outputs: OutputTables, fingerprints: Mapping[str, str]):
        self._outputs = outputs
        self._fingerprints = dict(fingerprints)

    def run(
        self,
        name: str,
        sources: Sequence[str],
        build: Callable[[], DataFrame | ValidationResult],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table ``name``, first building it from inputs and upstream stages if it is missing or stale."""
        source_fingerprints = repr(
            [(source, self._fingerprints[source]) for source in sources]
        )
        fingerprint = self._fingerprints[name] = hashlib.sha256(
            source_fingerprints.encode()
        ).hexdigest()
        table = self._outputs.table(name, partition_by=partition_by)
        if table.label != fingerprint:
            table.replace(build(), fingerprint)
        return table.read()
