"""Streaming ingestion of polls into the keyed table and the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import DEFAULT_ZONE, HOUR, to_micros, micros_between
from skytally.operators.joins import null_safe_left_join
from skytally.plans.collection.requests import DEFAULT_INTERVAL_SEC
from skytally.plans.ingestion.jobs import Ingestion
from skytally.schemas import POLL_SCHEMA, READING_KEY, READING_VERSION
from skytally.sources.tables import stream_table
from skytally.storage.tables import open_observation_table
from skytally.streaming.runs import StreamRun, batch_name


def start_ingestion(
    spark: SparkSession,
    polls_path: str,
    table_path: str,
    lake_root: str,
    run: StreamRun,
    zone: str = DEFAULT_ZONE,
    hourly_folders: bool = False,
) -> StreamingQuery:
    """Ingest new polls into both the keyed table and the lake, triggering every 300 seconds by default.

    There is no watermark: a reading of any age is upserted and written to the partition for its own hour.
    """
    ingestion = Ingestion(
        open_observation_table(spark, table_path, hourly_folders), lake_root, zone
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingestion.apply(batch_df, batch_name(batch_df, batch_id))

    polls_df = stream_table(spark, polls_path, POLL_SCHEMA, run.source_options)
    return run.start(
        polls_df.writeStream.foreachBatch(ingest_batch), DEFAULT_INTERVAL_SEC
    )


def with_lake_row_count(stored_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Add `lake_rows`, the lake's row count per key, to the keyed table's rows."""
    counts_df = lake_df.groupBy(*READING_KEY).agg(F.count("*").alias("lake_rows"))
    return null_safe_left_join(stored_df, counts_df, READING_KEY).fillna(
        {"lake_rows": 0}
    )


def find_late_keys(
    stored_df: DataFrame, lake_df: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Return the keys affected by late polls, with their lake partition, late poll count and stored version."""
    late_df = (
        lake_df.filter(
            micros_between("obs_time_utc", "ingest_ts") > to_micros(late_after)
        )
        .groupBy("source", "city", "obs_time_utc", "dt", "hour")
        .agg(F.count_distinct("seq").alias("late_polls"))
    )
    return null_safe_left_join(
        late_df, stored_df.select(*READING_KEY, *READING_VERSION), READING_KEY
    )
