"""Build and parse messages for the two weather topics. No transform shuffles, so all support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.functions.evaluation import evaluate_once
from skytally.functions.times import iso_text
from skytally.plans.collection.payloads import (
    CONDITION_JSON_TYPES,
    decode_conditions,
    filter_with_payload,
)
from skytally.schemas import MESSAGE_TOPIC, OPENWEATHERMAP, RAW_TOPIC

MESSAGE_FIELDS = {"city": doc.TEXT, **CONDITION_JSON_TYPES, "timestamp": doc.TEXT}

REJECT_TOPIC = "weather_data_rejects"
_REJECT_FIELDS = ("response_id", "city", "timestamp", "state", "status", "error")


def add_message_timestamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add `timestamp` as a UTC string, taken from the `clock` column or, by default, the current time."""
    return df.withColumn(
        "timestamp", iso_text(F.current_timestamp() if clock is None else clock)
    )


def route_responses(responses: DataFrame) -> DataFrame:
    """Add a `topic` and a JSON `value` to each openweathermap response.

    A complete payload becomes a five-field message with the requested city name. Any other
    response is routed to the reject topic with the rejection reason.
    """
    is_complete = F.col("state") == "complete"
    return add_message_timestamp(
        decode_conditions(responses), F.col("ingest_ts")
    ).withColumns(
        {
            "topic": F.when(is_complete, MESSAGE_TOPIC).otherwise(REJECT_TOPIC),
            "value": F.when(is_complete, doc.to_json_object(*MESSAGE_FIELDS)).otherwise(
                doc.to_json_object(*_REJECT_FIELDS)
            ),
        }
    )


def build_weather_messages(responses: DataFrame) -> DataFrame:
    """Build the five-field message for each complete response, both as columns and as JSON."""
    routed = route_responses(responses).filter(F.col("state") == "complete")
    return routed.select("response_id", "topic", *MESSAGE_FIELDS, "value")


def build_raw_messages(responses: DataFrame) -> DataFrame:
    """Build a raw topic message from each valid openweathermap payload, without adding or dropping fields."""
    payloads = filter_with_payload(responses.filter(F.col("source") == OPENWEATHERMAP))
    value = doc.strip_line_breaks(F.col("body")).alias("value")
    return payloads.select("response_id", F.lit(RAW_TOPIC).alias("topic"), value)


def parse_messages(deliveries: DataFrame) -> DataFrame:
    """Parse `payload` into the five message columns. Missing or wrongly typed fields are null."""
    parsed = deliveries.withColumn(
        "message", evaluate_once(doc.parse_json_object("payload", MESSAGE_FIELDS))
    )
    return parsed.select(
        *deliveries.columns, *[f"message.{name}" for name in MESSAGE_FIELDS]
    )
