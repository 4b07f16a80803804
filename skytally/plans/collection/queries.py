"""Collection queries over a data directory. Queries that write output use a new workspace."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.collection import (
    jobs,
    messages,
    payloads,
    requests,
    schedule,
    snapshots,
)
from skytally.schemas import MESSAGE_TOPIC, RAW_TOPIC, RESPONSE_SCHEMA
from skytally.session import new_workspace_path
from skytally.sources.tables import load, table_path
from skytally.sources.topics import FileTopics

SCHEDULE_CLOCK = datetime(2025, 4, 5, 16, tzinfo=UTC)
SCHEDULE_END = datetime(2025, 4, 6, tzinfo=UTC)


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one request per collector run, listed city and provider."""
    return requests.build_requests(
        load(spark, data_dir, "collector_runs"), load(spark, data_dir, "providers")
    )


def poll_schedule(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = SCHEDULE_CLOCK,
    end: datetime = SCHEDULE_END,
) -> DataFrame:
    """Return each collector run's scheduled cycles from `clock` (inclusive) to `end` (exclusive)."""
    tables = [
        load(spark, data_dir, name)
        for name in ("collector_runs", "poll_cycles", "provider_polls")
    ]
    return schedule.list_upcoming_cycles(schedule.with_next_cycle(*tables, clock), end)


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose HTTP status is exactly 200."""
    return load(spark, data_dir, "api_responses").filter(payloads.is_successful())


def filter_nonempty_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses whose body is a JSON object with at least one key."""
    return payloads.filter_with_payload(load(spark, data_dir, "api_responses")).select(
        *RESPONSE_SCHEMA.names
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and typed values of each openweathermap response."""
    decoded = payloads.decode_conditions(load(spark, data_dir, "api_responses"))
    return decoded.select(
        "response_id", "state", "temperature", "humidity", "descriptions"
    ).distinct()


def provider_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both providers' payloads into records, without converting units."""
    return payloads.flatten_payloads(load(spark, data_dir, "api_responses"))


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's ingestion time, both as a timestamp and as the string used in its message."""
    timestamped = messages.add_message_timestamp(
        load(spark, data_dir, "api_responses"), F.col("ingest_ts")
    )
    return timestamped.select("response_id", "ingest_ts", "timestamp")


def project_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five message fields of each complete response."""
    return messages.build_weather_messages(load(spark, data_dir, "api_responses")).drop(
        "topic", "value"
    )


def serialize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON message for each complete response."""
    return messages.build_weather_messages(
        load(spark, data_dir, "api_responses")
    ).select("response_id", "value")


def message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the messages in one pass, and read the topic back."""
    topics_path = new_workspace_path(spark, "topics")
    jobs.publish_messages(spark, table_path(data_dir, "api_responses"), topics_path)
    return (
        FileTopics(topics_path)
        .read(spark, [MESSAGE_TOPIC])
        .withColumnRenamed("payload", "value")
    )


def raw_message_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw payloads, and read the topic back. Messages have no IDs, so the join key is a content hash."""
    topics_path = new_workspace_path(spark, "topics")
    digest = F.sha2("value", 256).alias("digest")
    jobs.publish_raw_payloads(spark, table_path(data_dir, "api_responses"), topics_path)
    published = (
        FileTopics(topics_path)
        .read(spark, [RAW_TOPIC])
        .withColumnRenamed("payload", "value")
        .distinct()
    )
    response_digests = messages.build_raw_messages(
        load(spark, data_dir, "api_responses")
    ).select("response_id", digest)
    key_count = F.size(F.array_distinct(F.json_object_keys("value"))).alias(
        "top_level_keys"
    )
    return (
        published.select("*", digest)
        .join(response_digests, "digest")
        .select("response_id", "topic", "value", key_count)
    )


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch with a payload for each city slug."""
    latest = snapshots.get_latest_fetches(load(spark, data_dir, "api_responses"))
    return latest.select("city_slug", "city", "response_id", "ingest_ts", "body")


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature, humidity and weather from each city's latest payload."""
    return snapshots.get_latest_conditions(load(spark, data_dir, "api_responses"))


def city_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested city name's snapshot object key and the number of spellings that share it."""
    return snapshots.count_object_key_collisions(load(spark, data_dir, "api_responses"))


def snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one snapshot per city, and read the snapshots back."""
    root = new_workspace_path(spark, "snapshots")
    jobs.update_snapshots(spark, table_path(data_dir, "api_responses"), root)
    return snapshots.SnapshotStore(spark, root).read().drop("stored_key")
