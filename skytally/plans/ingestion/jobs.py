"""Ingestion jobs that load the keyed table and the lake and record audit metrics."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import (
    DEFAULT_ZONE,
    format_compact_timestamp,
    hour_number,
    hour_start,
)
from skytally.plans.ingestion import merge, normalize
from skytally.schemas import EXPORTED_OBSERVATION_SCHEMA, POLL_SCHEMA, POLL_CYCLE_SCHEMA
from skytally.session import cached, run_concurrently
from skytally.sources.tables import read_table
from skytally.storage import writes
from skytally.storage.lake import Lake, read_observations
from skytally.storage.tables import KeyedTable, open_observation_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Batch counts of rows inserted (`upserted`), updated (`modified`), submitted (`ops`) and rejected, and lake files."""

    upserted: int = 0
    modified: int = 0
    ops: int = 0
    rejected: int = 0
    n_files: int = 0


@dataclass(frozen=True)
class ArchiveReport:
    """The lake files belonging to a named batch."""

    batch: str
    n_files: int
    files: list[str]


class Ingestion:
    """Writes batches of polls to the keyed table and the lake. Shared by the batch and streaming jobs.

    Alongside the lake's `weather` directory, `rejects` holds rejected polls and `batch_audit` holds
    one report per batch.
    """

    def __init__(self, table: KeyedTable, lake_root: str, zone: str = DEFAULT_ZONE):
        self.spark = table.spark
        self.table = table
        self.lake = Lake(self.spark, lake_root)
        self.rejects_path = f"{lake_root}/rejects"
        self.audit_path = f"{lake_root}/batch_audit"
        self.zone = zone

    def apply(self, polls: DataFrame, batch: str) -> IngestReport:
        """Ingest a named batch idempotently. A retry after any interruption completes it without duplicates."""
        with cached(normalize.validate_polls(polls, self.zone)) as validated:
            partition_if_valid = F.when(
                F.col("reason").isNull(), self.table.layout.value
            )
            counts_by_partition = dict(
                validated.groupBy(partition_if_valid).count().collect()
            )
            if not counts_by_partition:
                return IngestReport()
            rejected_count = counts_by_partition.pop(None, 0)
            partitions = sorted(counts_by_partition)
            observations = normalize.select_valid_observations(validated)
            rejected_polls = writes.balanced(normalize.rejected(validated), ["reason"])

            # The counts compare the batch with the current table, so record them before the upsert.
            counts, files, _ = run_concurrently(
                self.spark,
                lambda: merge.compute_merge_counts(
                    observations, self.table.read(partitions)
                ).first(),
                lambda: (
                    self.lake.append_once(observations, batch) if partitions else []
                ),
                lambda: (
                    writes.append_once(rejected_polls, self.rejects_path, batch)
                    if rejected_count
                    else []
                ),
            )
            report = IngestReport(
                **counts.asDict(), rejected=rejected_count, n_files=len(files)
            )
            self._record(report, batch)
            self.table.upsert(observations, folders=partitions)
        log.info("Batch %s: %s; first files: %s", batch, report, "; ".join(files[:5]))
        return report

    def _record(self, report: IngestReport, batch: str) -> None:
        count_cols = [
            F.lit(count).cast("long").alias(name)
            for name, count in asdict(report).items()
        ]
        audit_row = self.spark.range(1, numPartitions=1).select(
            F.lit(batch).alias("batch"),
            F.current_timestamp().alias("recorded_at"),
            *count_cols,
        )
        writes.append_once(audit_row, self.audit_path, batch)


def ingest_polls(
    spark: SparkSession,
    polls_path: str,
    table_path: str,
    lake_root: str,
    batch: str | None = None,
    zone: str = DEFAULT_ZONE,
    hourly_folders: bool = False,
) -> IngestReport:
    """Normalize raw polls into observations, upsert them into the keyed table and append them to the lake.

    Pass a `batch` name to make the lake append idempotent too; without one, every run appends.
    """
    ingestion = Ingestion(
        open_observation_table(spark, table_path, hourly_folders), lake_root, zone
    )
    return ingestion.apply(
        read_table(spark, polls_path, POLL_SCHEMA), batch or writes.new_batch_name()
    )


def _archive(
    observations: DataFrame, lake_root: str, batch: str | None
) -> ArchiveReport:
    batch = batch or writes.new_batch_name()
    files = Lake(observations.sparkSession, lake_root).append_once(observations, batch)
    return ArchiveReport(batch, len(files), files)


def archive_polls(
    spark: SparkSession,
    polls_path: str,
    lake_root: str,
    batch: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> ArchiveReport:
    """Append observations from raw polls to the lake only, keeping duplicates. Idempotent for a named `batch`."""
    return _archive(
        normalize.to_observations(read_table(spark, polls_path, POLL_SCHEMA), zone),
        lake_root,
        batch,
    )


def archive_hours(
    spark: SparkSession,
    polls_path: str,
    lake_root: str,
    since: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    one_file_each: bool = False,
) -> list[ArchiveReport]:
    """Archive raw polls as one batch per UTC ingestion hour, named after the start of that hour.

    Each hour is written only once, so run this on complete hours only. Hours before that of `since` are skipped.
    With `one_file_each`, a batch never splits a large partition across multiple files and tasks.
    """
    polls = read_table(spark, polls_path, POLL_SCHEMA)
    ingest_hour = hour_start(hour_number("ingest_ts"))
    if since:
        polls = polls.filter(
            F.col("ingest_ts") >= hour_start(hour_number(F.lit(since)))
        )
    batched = normalize.to_observations(polls, zone).withColumn(
        writes.BATCH_COLUMN, format_compact_timestamp(ingest_hour)
    )
    with cached(batched):
        files_by_batch = Lake(spark, lake_root).append_batches(batched, one_file_each)
    return [
        ArchiveReport(batch, len(files), files)
        for batch, files in files_by_batch.items()
    ]


def backfill_exports(
    spark: SparkSession, exports_path: str, lake_root: str, batch: str | None = None
) -> ArchiveReport:
    """Append exported observations with a parseable timestamp to the lake. Idempotent for a named `batch`."""
    exports = normalize.parse_exports(
        read_table(spark, exports_path, EXPORTED_OBSERVATION_SCHEMA)
    )
    return _archive(
        exports.withColumn("seq", normalize.flip_sign_bit("import_id")),
        lake_root,
        batch,
    )


def merge_observations(
    spark: SparkSession,
    observations_path: str,
    table_path: str,
    hourly_folders: bool = False,
) -> None:
    """Merge observations, such as a lake's `weather` directory, into the keyed table, creating it if needed."""
    observations = read_observations(spark, observations_path)
    open_observation_table(spark, table_path, hourly_folders).upsert(
        observations, stored_wins_ties=True
    )


def compact_table(spark: SparkSession, table_path: str) -> None:
    """Drop the keyed table's superseded rows, so that any Parquet reader sees one row per reading."""
    open_observation_table(spark, table_path).compact()


def quarantine_polls(
    spark: SparkSession, polls_path: str, quarantine_path: str
) -> DataFrame:
    """Write polls that fail validation to a new table, partitioned by rejection reason."""
    validated = normalize.validate_polls(read_table(spark, polls_path, POLL_SCHEMA))
    return writes.create(normalize.rejected(validated), quarantine_path, ["reason"])


def audit_cycles(
    spark: SparkSession,
    polls_path: str,
    cycles_path: str,
    table_path: str,
    audit_path: str,
) -> DataFrame:
    """Write a new audit table of dry-run merge counts per poll cycle against the current keyed table."""
    observations = normalize.extract_observation_keys(
        read_table(spark, polls_path, POLL_SCHEMA)
    )
    stored = read_observations(spark, table_path)
    cycles = read_table(spark, cycles_path, POLL_CYCLE_SCHEMA)
    return writes.create(
        merge.summarize_cycles(observations, stored, cycles), audit_path
    )
