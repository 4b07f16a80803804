"""Parquet write operations: create, append, idempotent append, partition overwrite and rewrite."""

from __future__ import annotations

import posixpath
import re
import secrets
import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.storage.files import Folder, ScratchFolder

# Distributes rows across write tasks, given the partition columns.
RepartitionStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

BATCH_COLUMN = "batch"

_BATCHES_DIR = "_batches"
_REWRITES_DIR = "_rewrites"
_PARALLEL_MOVES = 16


def balanced(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits large partitions across tasks."""
    return rows.hint("rebalance", *folders) if folders else rows


def one_file_each(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Repartition so each table partition is written as one file by one task, regardless of size."""
    return rows.repartition(*folders)


def _write(rows: DataFrame, path: str, folders: Sequence[str], mode: str) -> None:
    options = {
        "partitionOverwriteMode": "dynamic",
        # A job commit publishes every completed task under its attempt ID. With the default ID,
        # it would also publish task output left behind by an earlier failed job.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        # A _SUCCESS marker is meaningless for a table that is updated continuously.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": mode == "errorifexists",
    }
    rows.write.mode(mode).options(**options).partitionBy(*folders).parquet(path)


def create(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    _write(balanced(rows, folders), path, folders, "errorifexists")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def append(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    repartition: RepartitionStrategy = balanced,
) -> None:
    """Append rows as new files. No shuffle occurs without partition columns (`folders`)."""
    _write(repartition(rows, folders), path, folders, "append")


def new_batch_name() -> str:
    """Generate a default batch name from the UTC time and a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"


def append_once(
    rows: DataFrame, path: str, batch: str, folders: Sequence[str] = ()
) -> list[str]:
    """Idempotently append a named batch and return its file paths.

    Files are written to a staging directory, listed in a manifest once complete, and only then moved
    into the table. A retry finds the manifest and moves any files that are still staged.
    """
    committer = _BatchCommitter(Folder(rows.sparkSession, path), folders)
    if (paths := committer.finish(batch)) is not None:
        return paths
    staging_dir = committer.new_attempt()
    append(rows, f"{staging_dir.path}/{BATCH_COLUMN}={batch}", folders)
    return committer.publish(staging_dir, [batch])[batch]


def append_batches(
    rows: DataFrame, path: str, folders: Sequence[str], repartition: RepartitionStrategy
) -> dict[str, list[str]]:
    """Like `append_once`, for every batch in the `batch` column in a single write. Scans `rows` twice."""
    committer = _BatchCommitter(Folder(rows.sparkSession, path), folders)
    paths = {
        batch: committer.finish(batch)
        for (batch,) in sorted(rows.select(BATCH_COLUMN).distinct().collect())
    }
    if new_batches := [batch for batch in paths if paths[batch] is None]:
        staging_dir = committer.new_attempt()
        append(
            rows.filter(rows[BATCH_COLUMN].isin(new_batches)),
            staging_dir.path,
            [BATCH_COLUMN, *folders],
            repartition,
        )
        paths |= committer.publish(staging_dir, new_batches)
    return paths


def is_batch_committed(spark: SparkSession, path: str, batch: str) -> bool:
    """Return whether the table has a manifest for the named batch."""
    return bool(_BatchCommitter(Folder(spark, path), ()).receipts(batch))


class _BatchCommitter:
    """Commits named batches. Files are staged in `_batches/<attempt>/batch=<name>` until a manifest exists."""

    def __init__(self, table: Folder, folders: Sequence[str]):
        self.table = table
        self.data_files = "*/" * len(folders) + "part-*"

    def receipts(self, batch: str) -> list[str]:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_' and '-': {batch!r}"
            )
        return self.table.find(f"{_BATCHES_DIR}/{batch}/*.ready")

    def new_attempt(self) -> ScratchFolder:
        return ScratchFolder(self.table.spark, f"{self.table.path}/{_BATCHES_DIR}")

    def publish(
        self, staging_dir: ScratchFolder, batches: Sequence[str]
    ) -> dict[str, list[str]]:
        """Write manifests and move an attempt's staged files into the table. Empty batches are not recorded."""
        files_by_batch = defaultdict(list)
        paths = {batch: [] for batch in batches}
        for staged_path in staging_dir.find(f"{BATCH_COLUMN}=*/{self.data_files}"):
            batch, file = staged_path.removeprefix(f"{BATCH_COLUMN}=").split("/", 1)
            files_by_batch[batch].append(file)
        for batch, files in files_by_batch.items():
            self.table.write_lines(
                f"{_BATCHES_DIR}/{batch}/{staging_dir.name}.ready", files
            )
            paths[batch] = self._move_in(batch, staging_dir.name, files, waiting=files)
        staging_dir.discard()
        return paths

    def finish(self, batch: str) -> list[str] | None:
        """Move in a batch's remaining staged files and return all its paths, or None if it has no manifest."""
        if not (manifests := self.receipts(batch)):
            return None
        attempt_id = posixpath.basename(manifests[0]).removesuffix(".ready")
        staging_dir = Folder(
            self.table.spark,
            f"{self.table.path}/{_BATCHES_DIR}/{attempt_id}/{BATCH_COLUMN}={batch}",
        )
        return self._move_in(
            batch,
            attempt_id,
            self.table.read_lines(manifests[0]),
            staging_dir.find(self.data_files),
        )

    def _move_in(
        self, batch: str, attempt_id: str, files: Sequence[str], waiting: Sequence[str]
    ) -> list[str]:
        target_names = {
            file: posixpath.join(
                posixpath.dirname(file), f"batch_{batch}_{file_id % 2**32:08x}.parquet"
            )
            for file_id, file in enumerate(
                files, zlib.crc32(f"{attempt_id}{batch}".encode())
            )
        }
        staging_path = f"{_BATCHES_DIR}/{attempt_id}/{BATCH_COLUMN}={batch}"
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    lambda file: self.table.move(
                        f"{staging_path}/{file}", target_names[file]
                    ),
                    waiting,
                )
            )
        return [f"{self.table.path}/{name}" for name in target_names.values()]


def replace_folders(rows: DataFrame, path: str, folders: Sequence[str]) -> None:
    """Overwrite only the partitions present in `rows`, without repartitioning."""
    if not folders:
        raise ValueError(
            "Only tables that are split into folders can be replaced in part."
        )
    _write(rows, path, folders, "overwrite")


def rewrite_partitions(
    rows: DataFrame, path: str, folders: Sequence[str], repartition: RepartitionStrategy
) -> None:
    """Overwrite partitions with rows derived from those same partitions.

    Spark replaces a partition in two steps, and a failure between them would lose it. The rows are therefore
    staged first, where `interrupted_rewrites` can recover them if the overwrite never completes.
    """
    staging_dir = ScratchFolder(rows.sparkSession, f"{path}/{_REWRITES_DIR}")
    staged_df = create(rows, staging_dir.path)
    staging_dir.mark("_saved")
    replace_folders(repartition(staged_df, folders), path, folders)
    staging_dir.mark("_applied")
    staging_dir.discard()


def _list_pending_rewrites(spark: SparkSession, path: str) -> list[str]:
    rewrites_dir = Folder(spark, f"{path}/{_REWRITES_DIR}")

    def find_marked_dirs(marker_name: str) -> set[str]:
        return {
            f"{rewrites_dir.path}/{posixpath.dirname(marker)}"
            for marker in rewrites_dir.find(f"*/{marker_name}")
        }

    return sorted(find_marked_dirs("_saved") - find_marked_dirs("_applied"))


def read_pending_rewrites(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame | None:
    """Read the staged rows of pending rewrites, if any. Readers need them, as their partitions may be missing."""
    pending_paths = _list_pending_rewrites(spark, path)
    return spark.read.schema(schema).parquet(*pending_paths) if pending_paths else None


@contextmanager
def interrupted_rewrites(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[DataFrame | None]:
    """Yield the result of `read_pending_rewrites`, and mark the rewrites as applied if the block succeeds."""
    pending_paths = _list_pending_rewrites(spark, path)
    yield read_pending_rewrites(spark, path, schema)
    for staging_path in pending_paths:
        Folder(spark, staging_path).mark("_applied")
