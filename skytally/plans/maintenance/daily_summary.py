"""Daily summary table per city and UTC date, refreshed incrementally with new, late and corrected readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from skytally.functions.measures import null_if_out_of_range
from skytally.functions.times import utc_date
from skytally.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    OBSERVATION_SCHEMA,
    READING_KEY,
    READING_VERSION,
    TEXT,
    schema_of,
)
from skytally.storage.lake import read_observations
from skytally.storage.tables import PartitionedTable, KeyedTable, PartitionSpec, by_date

_READING_SCHEMA = StructType(
    [OBSERVATION_SCHEMA[name] for name in (*READING_KEY, *READING_VERSION, "temp_c")]
)
_DAILY_SUMMARY_SCHEMA = schema_of(
    city=TEXT,
    obs_date=DateType(),
    readings=LONG,
    min_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    mean_temp_c=DOUBLE,
    last_ingest_ts=INSTANT,
)


def summarize_days(readings: DataFrame) -> DataFrame:
    """Aggregate the reading count, temperature statistics and latest ingestion time per city and UTC date."""
    return readings.groupBy("city", utc_date("obs_time_utc").alias("obs_date")).agg(
        F.count("*").alias("readings"),
        F.min(null_if_out_of_range("temp_c")).alias("min_temp_c"),
        F.max(null_if_out_of_range("temp_c")).alias("max_temp_c"),
        F.avg(null_if_out_of_range("temp_c")).alias("mean_temp_c"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


class DailySummary:
    """The `days` summary table and its backing `readings` table, both stored under `root`.

    A correction can invalidate a day's minimum or maximum, which cannot be recomputed from the summary alone.
    The latest temperature of every reading is therefore stored, and dates with new rows are re-aggregated.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.days = PartitionedTable(
            spark,
            f"{root}/days",
            _DAILY_SUMMARY_SCHEMA,
            PartitionSpec("dt", F.col("obs_date").cast("string")),
        )
        self._readings = KeyedTable(
            spark,
            f"{root}/readings",
            _READING_SCHEMA,
            by_date("obs_time_utc"),
            READING_KEY,
            READING_VERSION,
        )

    def refresh(self, observations: DataFrame) -> None:
        """Upsert observations and recompute only the affected date partitions. The refresh is idempotent."""
        updates = observations.filter(F.col("city").isNotNull())
        affected_partitions = self._readings.folders_of(updates)
        if affected_partitions:
            self._readings.upsert(updates, folders=affected_partitions)
            self.days.replace(summarize_days(self._readings.read(affected_partitions)))


def refresh_summary(
    spark: SparkSession,
    observations_path: str,
    summary_root: str,
    ingested_from: datetime | None = None,
    ingested_before: datetime | None = None,
) -> None:
    """Refresh the daily summary from observations, optionally filtered to an ingestion time range."""
    observations = read_observations(spark, observations_path)
    if ingested_from:
        observations = observations.filter(F.col("ingest_ts") >= ingested_from)
    if ingested_before:
        observations = observations.filter(F.col("ingest_ts") < ingested_before)
    DailySummary(spark, summary_root).refresh(observations)
