"""Decoding the providers' nested payloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions import documents as doc
from skytally.functions.evaluation import evaluated_once
from skytally.schemas import DOUBLE, LONG, OPENWEATHERMAP, TEXT, WEATHERAPI, schema_of

FieldPaths = Mapping[str, Mapping[str, str]]

FLAT_RECORD = schema_of(
    city=TEXT,
    country=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    local_time=TEXT,
    dt=LONG,
    temp_c=DOUBLE,
    humidity=DOUBLE,
    pressure_hpa=DOUBLE,
    wind_kph=DOUBLE,
    wind_speed=DOUBLE,
    condition=TEXT,
)

# Where each provider's payload holds the fields of a flat record.
FIELD_PATHS: FieldPaths = {
    WEATHERAPI: {
        "city": "location.name",
        "country": "location.country",
        "lat": "location.lat",
        "lon": "location.lon",
        "local_time": "current.last_updated",
        "temp_c": "current.temp_c",
        "humidity": "current.humidity",
        "pressure_hpa": "current.pressure_mb",
        "wind_kph": "current.wind_kph",
        "condition": "current.condition.text",
    },
    OPENWEATHERMAP: {
        "city": "name",
        "country": "sys.country",
        "lat": "coord.lat",
        "lon": "coord.lon",
        "dt": "dt",
        "temp_c": "main.temp",
        "humidity": "main.humidity",
        "pressure_hpa": "main.pressure",
        "wind_speed": "wind.speed",
        "condition": "weather[0].description",
    },
}

# The three values that messages and reports take from an openweathermap payload.
CONDITION_KINDS = {
    "temperature": doc.NUMBER,
    "humidity": doc.NUMBER,
    "weather": doc.TEXT,
}
CONDITION_PATHS = {
    "temperature": "main.temp",
    "humidity": "main.humidity",
    "weather": "weather[0].description",
}

_KINDS = {TEXT: doc.TEXT, DOUBLE: doc.NUMBER, LONG: doc.INTEGER}


def succeeded() -> Column:
    """Whether a call's status is exactly 200; false, not null, for a call without an answer."""
    return F.col("status").eqNullSafe(200)


def with_payload(responses: DataFrame) -> DataFrame:
    """The successful responses whose body is a JSON object with at least one key."""
    answered = responses.filter(succeeded() & doc.opens_with_key(F.col("body")))
    return (
        answered.withColumn("is_object", evaluated_once(doc.is_object("body")))
        .filter("is_object")
        .drop("is_object")
    )


def decode_conditions(responses: DataFrame) -> DataFrame:
    """The openweathermap responses with their `state`, `temperature`, `humidity`, `weather` and `descriptions`.

    The state is the first that fits of 'failed', 'empty', 'malformed', 'incomplete' and 'complete'.
    A payload is complete if it has all three values; a null counts as a value.
    """
    kinds = {**CONDITION_KINDS, "descriptions": doc.TEXT}
    payload = doc.read_object(
        "body", kinds, {**CONDITION_PATHS, "descriptions": "weather[].description"}
    )
    state = (
        F.when(~succeeded(), "failed")
        .when(F.col("payload.absent") == "", "complete")
        .when(doc.says_nothing(F.col("body")), "empty")
        .when(F.col("payload").isNull(), "malformed")
        .otherwise("incomplete")
    )
    return (
        responses.filter(F.col("source") == OPENWEATHERMAP)
        .withColumn("payload", evaluated_once(F.when(succeeded(), payload)))
        .select(
            *responses.columns,
            state.alias("state"),
            *[f"payload.{name}" for name in kinds],
        )
    )


def flatten_payloads(
    responses: DataFrame,
    field_paths: FieldPaths = FIELD_PATHS,
    fields: StructType = FLAT_RECORD,
) -> DataFrame:
    """One flat record per distinct response with a payload, following each source's field-to-path map.

    A field is null where its source has no path for it, or the value is absent or of another type.
    """
    return (
        _with_record(
            responses.filter(succeeded() & doc.opens_with_key(F.col("body"))),
            field_paths,
            fields,
        )
        .filter(F.col("record").isNotNull())
        .select("response_id", "source", *[f"record.{name}" for name in fields.names])
        .distinct()
    )


def as_polls(
    responses: DataFrame, cycle_id: Column, field_paths: FieldPaths = FIELD_PATHS
) -> DataFrame:
    """Restate responses as the polls that ingestion reads, each payload becoming a flat record with it as `raw`.

    An absent field stays absent and a body that is no payload stays as it is, for ingestion to reject.
    """

    def member(field: str, path: str) -> Column:
        # Polls carry a provider's local time under the name of the column that it becomes.
        value = F.col("record")[field].alias(
            "obs_time_utc" if field == "local_time" else field
        )
        is_present = F.find_in_set(F.lit(path), "record.absent") == 0
        return F.when(is_present, F.btrim(doc.to_document(value), F.lit("{}")))

    def flat_body(paths: Mapping[str, str]) -> Column:
        members = [
            *(member(field, path) for field, path in paths.items()),
            F.concat(F.lit('"raw":'), "body"),
        ]
        return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))

    flattened = [
        F.when(
            F.col("record").isNotNull() & (F.col("source") == source), flat_body(paths)
        )
        for source, paths in field_paths.items()
    ]
    return _with_record(responses, field_paths, FLAT_RECORD).select(
        F.col("response_id").alias("seq"),
        cycle_id.cast("long").alias("cycle_id"),
        "ingest_ts",
        "source",
        "city",
        "status",
        F.coalesce(*flattened, "body").alias("body"),
        "error",
    )


def _with_record(
    responses: DataFrame, field_paths: FieldPaths, fields: StructType
) -> DataFrame:
    kinds = {field.name: _KINDS[field.dataType] for field in fields}
    record = F.when(
        succeeded(), doc.read_by_sender("body", "source", kinds, field_paths)
    )
    return responses.withColumn("record", evaluated_once(record))
