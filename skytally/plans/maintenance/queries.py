"""Maintenance queries over a data directory. Queries that write output use a new workspace."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.maintenance import daily_summary, history, reconciliation
from skytally.session import new_workspace_path
from skytally.sources.tables import load, table_path
from skytally.storage.lake import Lake

WINDOW_START = datetime(2025, 4, 1, 17, 30, tzinfo=UTC)
WINDOW_END = datetime(2025, 4, 3, 5, 15, tzinfo=UTC)
FIRST_AS_OF_TIME = datetime(2025, 3, 23, tzinfo=UTC)
REFRESHED_FROM = datetime(2025, 4, 3, tzinfo=UTC)


def read_lake_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime = WINDOW_START,
    end: datetime = WINDOW_END,
) -> DataFrame:
    """Write observations to a partitioned lake and read back the deduplicated readings in a time range."""
    root = new_workspace_path(spark, "lake")
    Lake(spark, root).append(load(spark, data_dir, "observation_lake"))
    return history.read_window(spark, root, start, end)


def reconcile_store_and_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching and mismatched keys between the keyed table and the lake, per source and date."""
    store_path = table_path(data_dir, "observation_store")
    lake_path = table_path(data_dir, "observation_lake")
    return reconciliation.reconcile(
        spark, store_path, lake_path, new_workspace_path(spark, "drift")
    )


def repair_lake_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows found only in the keyed table into a new lake directory, and return them."""
    store_path = table_path(data_dir, "observation_store")
    lake_path = table_path(data_dir, "observation_lake")
    return reconciliation.repair_lake(
        spark, store_path, new_workspace_path(spark, "lake"), history_path=lake_path
    )


def observations_as_of(
    spark: SparkSession,
    data_dir: str,
    first_midnight: datetime = FIRST_AS_OF_TIME,
    midnights: int = 14,
) -> DataFrame:
    """Return the latest available reading per city and source as of each consecutive midnight."""
    return history.get_readings_as_of(
        load(spark, data_dir, "observation_lake"), first_midnight, midnights
    )


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised reading with its validity interval."""
    return history.list_revisions(load(spark, data_dir, "observation_lake"))


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, refreshed_from: datetime = REFRESHED_FROM
) -> DataFrame:
    """Build the daily summary from rows ingested before `refreshed_from`, then refresh it with the remaining rows."""
    lake_path = table_path(data_dir, "observation_lake")
    root = new_workspace_path(spark, "daily-summary")
    daily_summary.refresh_summary(
        spark, lake_path, root, ingested_before=refreshed_from
    )
    daily_summary.refresh_summary(spark, lake_path, root, ingested_from=refreshed_from)
    summary = daily_summary.DailySummary(spark, root).days.read()
    return summary.withColumn(
        "refreshed", F.col("last_ingest_ts") >= refreshed_from
    ).drop("last_ingest_ts")
