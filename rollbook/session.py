"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These settings do not affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share many stages, so cache their generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("rollbook").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    If none is configured, local mode uses a temporary directory that is removed at process exit. On a
    cluster this raises ``RuntimeError`` instead, because node-local files would be lost with their node.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="rollbook-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so that it is computed once and survives executor loss.

    Used when several branches of a job read one expensive result, and to truncate lineage in loops.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back, for long loops that self-join their state.

    A checkpoint retains Spark's size estimate. Each self-join squares that estimate, until arithmetic on the huge
    number stalls the planner. Reading from files resets the estimate to their actual size.
    """
    path = f"{get_shared_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_in_parallel(spark: SparkSession, *branches: Callable[[], object]) -> list:
    """Run independent branches of a job concurrently, so that small stages do not leave the cluster idle.

    All branches finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
    return [future.result() for future in futures]
