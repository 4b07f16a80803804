"""Normalization of provider records into observations with a common schema, UTC timestamps and metric units."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.functions.evaluation import evaluate_once
from skytally.functions.measures import kph_to_ms
from skytally.functions.times import (
    DEFAULT_ZONE,
    epoch_to_utc,
    exported_to_utc,
    local_to_utc,
)
from skytally.plans.collection.payloads import is_successful
from skytally.schemas import (
    OBSERVATION_SCHEMA,
    OPENWEATHERMAP,
    READING_KEY,
    READING_VERSION,
    WEATHERAPI,
)

# Fields shared by all providers, copied to the observation unchanged.
_COMMON_FIELDS = {
    "city": doc.TEXT,
    "country": doc.TEXT,
    "lat": doc.NUMBER,
    "lon": doc.NUMBER,
    "temp_c": doc.NUMBER,
    "humidity": doc.NUMBER,
    "pressure_hpa": doc.NUMBER,
    "condition": doc.TEXT,
    "raw": doc.JSON,
}

# Provider-specific time and wind fields. Despite its name, `obs_time_utc` holds local time.
_PROVIDER_FIELDS = {
    WEATHERAPI: {"obs_time_utc": doc.TEXT, "wind_kph": doc.NUMBER},
    OPENWEATHERMAP: {"dt": doc.NUMBER, "wind_speed": doc.NUMBER},
}


def validate_polls(polls: DataFrame, zone: Column | str = DEFAULT_ZONE) -> DataFrame:
    """Normalize and validate polls in one pass, setting `reason` for those that fail validation.

    Split the result with `select_valid_observations` and `rejected`. A record needs all of its provider's
    fields and a valid timestamp; its other values may be null. Local times are interpreted in `zone`.
    """
    return _parse_and_validate(polls, zone, _COMMON_FIELDS)


def _parse_and_validate(
    polls: DataFrame, zone: Column | str, common_fields: Mapping[str, doc.FieldType]
) -> DataFrame:
    field_types = {
        **common_fields,
        **_PROVIDER_FIELDS[WEATHERAPI],
        **_PROVIDER_FIELDS[OPENWEATHERMAP],
    }
    paths = {
        source: {key: key for key in (*common_fields, *fields)}
        for source, fields in _PROVIDER_FIELDS.items()
    }
    record = F.when(
        is_successful(), doc.parse_json_by_source("body", "source", field_types, paths)
    )
    observed_at = F.coalesce(
        epoch_to_utc(F.col("record.dt")),
        local_to_utc(F.col("record.obs_time_utc"), zone),
    )
    wind_speed = F.when(
        F.col("source") == WEATHERAPI, kph_to_ms(F.col("record.wind_kph"))
    )
    reason = (
        F.when(~is_successful(), "fetch_failed")
        .when(~F.col("source").isin(*_PROVIDER_FIELDS), "unknown_source")
        .when(F.col("record").isNull(), "bad_json")
        .when(F.col("record.absent") != "", "missing_key")
        .when(F.col("obs_time_utc").isNull(), "bad_time")
    )
    return (
        polls.withColumn("record", evaluate_once(record))
        .withColumn("obs_time_utc", evaluate_once(observed_at))
        .withColumns(
            {
                "reason": reason,
                "wind_speed_ms": wind_speed.otherwise(F.col("record.wind_speed")),
            }
        )
        .selectExpr(
            "source",
            "obs_time_utc",
            *[f"record.{key}" for key in common_fields],
            "'current' AS obs_type",
            "wind_speed_ms",
            *READING_VERSION,
            "cycle_id",
            "city AS requested_city",
            "reason",
            "nullif(record.absent, '') AS missing_keys",
            "IF(reason IS NULL, NULL, body) AS body",
        )
    )


def select_valid_observations(validated: DataFrame) -> DataFrame:
    """Return the observations that passed validation, with their `cycle_id`. Duplicates are kept."""
    return validated.filter(F.col("reason").isNull()).select(
        *OBSERVATION_SCHEMA.names, "cycle_id"
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the polls that failed validation, with the requested city, rejection reason and raw body."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "seq",
        "source",
        F.col("requested_city").alias("city"),
        "reason",
        "missing_keys",
        "body",
    )


def to_observations(polls: DataFrame, zone: Column | str = DEFAULT_ZONE) -> DataFrame:
    """Convert polls to observations, discarding those that fail validation."""
    return select_valid_observations(
        validate_polls(polls.filter(is_successful()), zone)
    )


def extract_observation_keys(
    polls: DataFrame, zone: Column | str = DEFAULT_ZONE
) -> DataFrame:
    """Return only the key, version and cycle of each observation, to avoid copying the payloads."""
    validated = _parse_and_validate(
        polls.filter(is_successful()), zone, {**_COMMON_FIELDS, "raw": doc.IGNORED}
    )
    return validated.filter(F.col("reason").isNull()).select(
        *READING_KEY, *READING_VERSION, "cycle_id"
    )


def parse_successful_polls(
    polls: DataFrame, field_types: Mapping[str, doc.FieldType]
) -> DataFrame:
    """Return successful polls with a JSON object body, parsing the given fields into `record`. Fields may be missing."""
    records = polls.filter(is_successful()).withColumn(
        "record", evaluate_once(doc.parse_json_object("body", field_types))
    )
    return records.filter(F.col("record").isNotNull())


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse the timestamps of exported observations, dropping rows where parsing fails."""
    parsed = exports.withColumn(
        "obs_time_utc", evaluate_once(exported_to_utc(F.col("obs_time_utc")))
    )
    return parsed.filter(F.col("obs_time_utc").isNotNull())


def flip_sign_bit(col_name: str) -> Column:
    """Convert an export's `import_id` to a lake `seq`, or vice versa.

    Flipping the sign bit preserves the order of the IDs and moves them out of the range used by polls.
    """
    return F.col(col_name).bitwiseXOR(F.lit(-(2**63)))
