"""Partitioned tables whose update cost depends on the partitions a batch touches, not on table size."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.times import date_text, hour_text
from skytally.operators.latest import keep_latest
from skytally.schemas import (
    LONG,
    OBSERVATION_SCHEMA,
    READING_KEY,
    READING_VERSION,
    schema_of,
)
from skytally.sources.tables import empty_table
from skytally.storage import writes
from skytally.storage.files import Folder

# A keyed table is compacted automatically once a partition accumulates this many change batches.
COMPACT_AFTER = 32

_CHANGE_MARKER_PREFIX = "_change_"


class PartitionSpec(NamedTuple):
    """Maps a row to its partition directory, `<name>=<value>`. The value must be a path-safe string."""

    name: str
    value: Column


def by_date(time: str, name: str = "dt") -> PartitionSpec:
    """Partition by the UTC date of a timestamp column."""
    return PartitionSpec(name, date_text(time))


def by_hour(time: str) -> PartitionSpec:
    """Partition by the UTC hour of a timestamp column, e.g. `dt_hour=2025-04-05T07`."""
    return PartitionSpec(
        "dt_hour", F.concat(date_text(time), F.lit("T"), hour_text(time))
    )


def partition_by_hash(column: str, num_buckets: int = 16) -> PartitionSpec:
    """Hash-partition by a column. The number of buckets must not change for an existing table."""
    return PartitionSpec(
        "bucket", F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("string")
    )


class PartitionedTable:
    """A Parquet table partitioned by a value derived from each row."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, layout: PartitionSpec
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.layout = layout

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        return sorted(
            row[0] for row in df.select(self.layout.value).distinct().collect()
        )

    def stored_folders(self) -> set[str]:
        """Return the partition values that exist in storage."""
        prefix = f"{self.layout.name}="
        names = Folder(self.spark, self.path).find("[!_.]*")
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{self.path} holds data outside {prefix}... folders; load it into a new table."
            )
        return {name.removeprefix(prefix) for name in names}

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of any others."""
        return self._scan(self._held(folders), self.schema)

    def _held(self, folders: Collection[str] | None) -> set[str]:
        return (
            self.stored_folders()
            if folders is None
            else self.stored_folders().intersection(folders)
        )

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [
            f"{self.path}/{self.layout.name}={partition}"
            for partition in sorted(folders)
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions."""
        writes.append(self._placed(df), self.path, [self.layout.name])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which must not be read from this table."""
        partition_cols = [self.layout.name]
        writes.replace_folders(
            writes.balanced(self._placed(df), partition_cols), self.path, partition_cols
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, self.layout.value.alias(self.layout.name))


class KeyedTable(PartitionedTable):
    """A merge-on-read table that keeps the highest version per key. Partitioning must depend only on the key.

    An upsert appends only new or changed rows and marks their partitions. `read` deduplicates the marked
    partitions and `compact` rewrites them. Until then, a plain Parquet reader also sees superseded rows. Files
    have two extra columns: `revision` counts a key's changes, and `digest` is the row hash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec,
        key: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, path, schema, layout)
        self.key = key
        self.version = version
        self._file_schema = StructType(
            [*schema, *schema_of(revision=LONG, digest=LONG)]
        )
        self._precedence = [*version, "revision"]

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all). Only changed partitions are shuffled."""
        return self._current(folders).drop("revision", "digest")

    def all_folders(self) -> set[str]:
        """Return all partition values, including any removed by an interrupted compaction and not yet restored."""
        pending_df = self._saved(None)
        return self.stored_folders().union(
            [] if pending_df is None else self.folders_of(pending_df)
        )

    def _current(self, folders: Collection[str] | None) -> DataFrame:
        if self._saved(folders) is not None:
            return keep_latest(self._all_versions(folders), self.key, self._precedence)
        existing_partitions = self._held(folders)
        changed_partitions = existing_partitions.intersection(
            self._change_counts(folders)
        )
        unchanged_df = self._scan(
            existing_partitions - changed_partitions, self._file_schema
        )
        if not changed_partitions:
            return unchanged_df
        return unchanged_df.union(
            keep_latest(
                self._scan(changed_partitions, self._file_schema),
                self.key,
                self._precedence,
            )
        )

    def _saved(self, folders: Collection[str] | None) -> DataFrame | None:
        pending_df = writes.read_pending_rewrites(
            self.spark, self.path, self._file_schema
        )
        return (
            pending_df
            if pending_df is None or folders is None
            else pending_df.filter(self.layout.value.isin(list(folders)))
        )

    def _all_versions(self, folders: Collection[str] | None) -> DataFrame:
        stored_df = self._scan(self._held(folders), self._file_schema)
        pending_df = self._saved(folders)
        return stored_df if pending_df is None else stored_df.union(pending_df)

    def _change_counts(self, folders: Collection[str] | None = None) -> Counter[str]:
        partition_glob = "*" if folders is None else "{" + ",".join(folders) + "}"
        markers = Folder(self.spark, self.path).find(
            f"{self.layout.name}={partition_glob}/{_CHANGE_MARKER_PREFIX}*"
        )
        return Counter(marker.partition("/")[0].partition("=")[2] for marker in markers)

    def upsert(
        self,
        batch: DataFrame,
        *,
        folders: Sequence[str] | None = None,
        stored_wins_ties: bool = False,
    ) -> None:
        """Insert new keys and fully replace older rows. Keys are never deleted, and a replay writes no data.

        If `folders_of(batch)` is already known, pass it as `folders` to avoid scanning the batch twice.
        """
        folders = self.folders_of(batch) if folders is None else folders
        if folders:
            self.apply(
                self.changes(batch, folders, stored_wins_ties=stored_wins_ties), folders
            )

    def changes(
        self,
        batch: DataFrame,
        folders: Sequence[str],
        *,
        stored_wins_ties: bool = False,
    ) -> DataFrame:
        """Return the batch's inserts and updates, reading only keys, versions and digests from the table."""
        key_sql = ", ".join(self.key)
        version_sql = f"struct({', '.join(['0', *self.version])})"
        # The windows and join share this key, so each side shuffles once. The hash comes first as it sorts fastest.
        key_exprs = [
            f"xxhash64({key_sql}) AS key_hash",
            f"struct({key_sql}) AS whole_key",
        ]
        join_keys = ["key_hash", "whole_key"]
        digest_sql = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in self.schema.names)}) AS digest"

        source_df = keep_latest(
            batch.selectExpr(*self.schema.names, digest_sql, *key_exprs),
            join_keys,
            [*self.version, "digest"],
        )
        target_df = keep_latest(
            self._all_versions(folders).selectExpr("*", *key_exprs),
            join_keys,
            self._precedence,
        )
        target_df = target_df.selectExpr(
            *join_keys,
            f"{version_sql} AS held_version",
            "digest AS held_digest",
            "revision",
        )
        upsert_condition = "held_version IS NULL OR {0} > held_version"
        if not stored_wins_ties:
            upsert_condition += (
                " OR {0} = held_version AND digest IS DISTINCT FROM held_digest"
            )
        changes_df = source_df.join(target_df, join_keys, "left").filter(
            upsert_condition.format(version_sql)
        )
        return changes_df.selectExpr(
            *self.schema.names, "coalesce(revision + 1, 0) AS revision", "digest"
        )

    def apply(self, changes_df: DataFrame, folders: Sequence[str]) -> None:
        """Write the result of `changes`, then compact if needed."""
        self._add(changes_df, folders)
        if (
            max(self._change_counts(folders).values(), default=0) >= COMPACT_AFTER
            or self._saved(None) is not None
        ):
            self.compact()

    def _add(self, df: DataFrame, folders: Sequence[str]) -> None:
        root = Folder(self.spark, self.path)
        for partition in self._held(folders):
            root.mark(
                f"{self.layout.name}={partition}/{_CHANGE_MARKER_PREFIX}{uuid.uuid4().hex}"
            )
        self.append(df)

    def compact(self) -> None:
        """Rewrite changed partitions, dropping superseded rows. An interrupted run loses no data."""
        with writes.interrupted_rewrites(
            self.spark, self.path, self._file_schema
        ) as recovered_df:
            if recovered_df is not None:
                self._add(recovered_df, self.folders_of(recovered_df))
        if changed_partitions := self._change_counts():
            writes.rewrite_partitions(
                self._placed(self._current(changed_partitions)),
                self.path,
                [self.layout.name],
                writes.balanced,
            )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._file_schema.names, self.layout.value.alias(self.layout.name)
        )


def open_observation_table(
    spark: SparkSession, path: str, hourly_folders: bool = False
) -> KeyedTable:
    """Open the observation table, keyed by source, city and observation time.

    A merge reads all keys in the partitions it touches. Create the table with `hourly_folders` if a full
    day has too many keys to read per batch; afterwards the layout is detected from the directory names.
    """
    partition_by = (
        by_hour if hourly_folders or Folder(spark, path).find("dt_hour=*") else by_date
    )
    return KeyedTable(
        spark,
        path,
        OBSERVATION_SCHEMA,
        partition_by("obs_time_utc"),
        READING_KEY,
        READING_VERSION,
    )
