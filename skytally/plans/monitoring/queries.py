"""Monitoring queries over a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.analytics.readings import load_readings
from skytally.plans.monitoring import (
    aliases,
    calls,
    coverage,
    deliveries,
    payload_shapes,
    quality,
)
from skytally.session import new_workspace_path
from skytally.sources.tables import load, table_path

CHECKED_AT = datetime(2025, 4, 5, tzinfo=UTC)


def provider_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's hourly success rate and failure counts by type."""
    return calls.compute_hourly_availability(load(spark, data_dir, "provider_polls"))


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed calls per provider and city."""
    return calls.find_outages(load(spark, data_dir, "api_responses"))


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each poll cycle made its configured calls and started on schedule."""
    tables = ("poll_cycles", "collector_runs", "providers", "provider_polls")
    return calls.check_cycles(*(load(spark, data_dir, name) for name in tables))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag per provider and day."""
    return coverage.profile_ingestion_lag(load(spark, data_dir, "observation_lake"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than two hours in each series, as backfill candidates."""
    return coverage.find_gaps(load(spark, data_dir, "observation_lake"))


def city_freshness(
    spark: SparkSession, data_dir: str, checked_at: datetime = CHECKED_AT
) -> DataFrame:
    """Report whether each registered city's data from each provider is fresh, stale or has never arrived."""
    lake, cities, providers = (
        load(spark, data_dir, name)
        for name in ("observation_lake", "cities", "providers")
    )
    return coverage.check_freshness(lake, cities, providers, checked_at)


def observation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-range values per provider and day, quarantining the latter in a new workspace."""
    return quality.check_quality(
        spark,
        table_path(data_dir, "observation_lake"),
        new_workspace_path(spark, "quarantine"),
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds that repeated the same values for six hours or more."""
    return quality.find_stuck_feeds(load_readings(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated temperature spikes of at least eight degrees relative to both adjacent readings."""
    return quality.find_spikes(load_readings(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path and type per provider, with its frequency and first and last seen times."""
    return payload_shapes.discover_paths(load(spark, data_dir, "api_responses"))


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group city names that providers resolve to the same location."""
    return aliases.group_aliases(load(spark, data_dir, "provider_polls"))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeds whose timestamps are consistently offset by whole hours."""
    return coverage.find_clock_offsets(load(spark, data_dir, "observation_lake"))


def poll_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's redundant poll rate and average interval between new readings."""
    return coverage.measure_redundant_polls(load(spark, data_dir, "observation_lake"))


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, resent and missing records per topic partition."""
    return deliveries.audit_partitions(load(spark, data_dir, "topic_records"))
