"""Decode topic records and filter out late-arriving messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.functions.evaluation import evaluate_once
from skytally.functions.times import (
    HOUR,
    epoch_to_utc,
    iso_to_utc,
    to_micros,
    micros_between,
)
from skytally.plans.collection.messages import MESSAGE_FIELDS, parse_messages
from skytally.plans.collection.payloads import CONDITION_JSON_TYPES, CONDITION_PATHS
from skytally.schemas import MESSAGE_TOPIC, RAW_TOPIC
from skytally.sources.topics import stream_records
from skytally.streaming.runs import StreamRun

# Event-time jobs drop messages appended more than this long after their event time.
ALLOWED_LATENESS = 2 * HOUR

MESSAGE_ID_COLUMNS = ("partition_no", "log_offset")


def decode_records(records: DataFrame) -> DataFrame:
    """Decode records from both topics into a common schema, setting `reason` on invalid records."""
    paths_by_topic = {
        MESSAGE_TOPIC: {name: name for name in MESSAGE_FIELDS},
        RAW_TOPIC: {"city": "name", "dt": "dt", **CONDITION_PATHS},
    }
    message = doc.parse_json_by_source(
        "payload", "topic", {**MESSAGE_FIELDS, "dt": doc.NUMBER}, paths_by_topic
    )
    event_time = F.coalesce(
        iso_to_utc(F.col("message.timestamp")), epoch_to_utc(F.col("message.dt"))
    )
    reason = (
        F.when(~F.col("topic").isin(*paths_by_topic), "unknown_topic")
        .when(F.col("message").isNull(), "bad_json")
        .when(F.col("message.city").isNull(), "no_city")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    value_columns = [f"message.{name}" for name in CONDITION_JSON_TYPES]
    return (
        records.withColumn("message", evaluate_once(message))
        .withColumn("event_time", evaluate_once(event_time))
        .select(
            *records.columns,
            "message.city",
            "event_time",
            *value_columns,
            reason.alias("reason"),
        )
    )


def subscribe_to_messages(
    spark: SparkSession, location: str, run: StreamRun
) -> DataFrame:
    """Stream records of the five-field message topic from Kafka or a topic dump."""
    return stream_records(spark, location, [MESSAGE_TOPIC], run.source_options)


def parse_valid_messages(records: DataFrame) -> DataFrame:
    """Parse five-field messages, keeping those with a city and a valid `event_time`. Does not deduplicate redeliveries."""
    messages = parse_messages(records.filter(F.col("topic") == MESSAGE_TOPIC))
    with_event_time_df = messages.withColumn(
        "event_time", evaluate_once(iso_to_utc(F.col("timestamp")))
    )
    return with_event_time_df.dropna(subset=["city", "event_time"]).drop(
        "topic", "payload", "timestamp"
    )


def parse_on_time_messages(records: DataFrame) -> DataFrame:
    """Return valid messages appended within `ALLOWED_LATENESS`. Unlike a watermark, this is independent of batching."""
    return parse_valid_messages(records).filter(
        micros_between("event_time", "appended_at") <= to_micros(ALLOWED_LATENESS)
    )
