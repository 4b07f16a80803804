"""Spark session configuration and the shared directory for intermediate results."""

from __future__ import annotations

import atexit
import re
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

RUNTIME_SETTINGS = {
    # Duplicate keys in a payload resolve to the last value, as in most JSON parsers.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike the default INT96, this type has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Cap the batch size: long strings are copied several times off-heap when passing through a Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Readings compress so well that a megabyte takes seconds to process, so use small partitions to keep all cores busy.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.openCostInBytes": "512k",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SETTING_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("skytally").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults, plus the local ones in local mode, without overriding values already set."""
    local_settings = LOCAL_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for name, value in (
        RUNTIME_SETTINGS | (local_settings if _is_local(spark) else {})
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local mode defaults to a temp directory deleted on exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="skytally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/skytally-{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, where they survive executor loss, and truncate their lineage.

    The upstream shuffle files are no longer needed afterwards, so Spark is asked to clean them up immediately.
    """
    sc = rows.sparkSession.sparkContext
    shared_dir = get_shared_dir(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    with _SETTING_LOCK, overridden(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # Spark captures this setting when the query is created.
        rows = rows.select("*")
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across several actions, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. All steps finish before any error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
