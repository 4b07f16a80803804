"""Explicit table schemas and constants shared across jobs. Input schemas are never inferred."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WEATHERAPI = "weatherapi"
OPENWEATHERMAP = "openweathermap"

MESSAGE_TOPIC = "weather_data"
RAW_TOPIC = "weather-data"

# Natural key of a reading. The timestamp comes first because sorts compare the leading column fastest.
READING_KEY = ("obs_time_utc", "city", "source")

# Orders rows with the same key: the row with the higher version was written later.
READING_VERSION = ("ingest_ts", "seq")

READING_VALUES = ("temp_c", "humidity", "pressure_hpa", "wind_speed_ms", "condition")

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
INSTANT = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OBSERVATION_FIELDS = {
    "source": TEXT,
    "city": TEXT,
    "obs_time_utc": INSTANT,
    "country": TEXT,
    "lat": DOUBLE,
    "lon": DOUBLE,
    "obs_type": TEXT,
    "temp_c": DOUBLE,
    "humidity": DOUBLE,
    "pressure_hpa": DOUBLE,
    "wind_speed_ms": DOUBLE,
    "condition": TEXT,
    "ingest_ts": INSTANT,
    "raw": TEXT,
}
_RESPONSE_FIELDS = {
    "ingest_ts": INSTANT,
    "source": TEXT,
    "city": TEXT,
    "status": INT,
    "body": TEXT,
    "error": TEXT,
}

OBSERVATION_SCHEMA = schema_of(**_OBSERVATION_FIELDS, seq=LONG)
EXPORTED_OBSERVATION_SCHEMA = schema_of(
    import_id=LONG, **{**_OBSERVATION_FIELDS, "obs_time_utc": TEXT}
)
POLL_SCHEMA = schema_of(seq=LONG, cycle_id=LONG, **_RESPONSE_FIELDS)
RESPONSE_SCHEMA = schema_of(response_id=LONG, **_RESPONSE_FIELDS)
TOPIC_RECORD_SCHEMA = schema_of(
    log_offset=LONG, topic=TEXT, partition_no=LONG, appended_at=INSTANT, payload=TEXT
)
PROVIDER_SCHEMA = schema_of(source=TEXT, url_prefix=TEXT, url_suffix=TEXT)
CITY_SCHEMA = schema_of(
    city=TEXT, country=TEXT, province=TEXT, lat=DOUBLE, lon=DOUBLE, tz_name=TEXT
)
COLLECTOR_RUN_SCHEMA = schema_of(run_id=LONG, city_list=TEXT, interval_sec=INT)
POLL_CYCLE_SCHEMA = schema_of(cycle_id=LONG, run_id=LONG, started_at=INSTANT)

TABLE_SCHEMAS = {
    "providers": PROVIDER_SCHEMA,
    "cities": CITY_SCHEMA,
    "collector_runs": COLLECTOR_RUN_SCHEMA,
    "poll_cycles": POLL_CYCLE_SCHEMA,
    "provider_polls": POLL_SCHEMA,
    "api_responses": RESPONSE_SCHEMA,
    "topic_records": TOPIC_RECORD_SCHEMA,
    "observation_lake": OBSERVATION_SCHEMA,
    "observation_store": OBSERVATION_SCHEMA,
    "observation_imports": EXPORTED_OBSERVATION_SCHEMA,
}
