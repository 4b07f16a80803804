"""Builders for small test tables. All locations, readings and payloads are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import MESSAGE_TOPIC, OPENWEATHERMAP, TABLE_SCHEMAS, WEATHERAPI

Record = dict[str, Any]

MIDNIGHT = datetime(2025, 4, 5, tzinfo=UTC)

# Sentinel value: keys set to it are omitted from the JSON.
ABSENT = object()


def time_at(hours: float = 0, minutes: float = 0) -> datetime:
    """Return a timestamp offset from midnight on the default test date."""
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def as_json(defaults: Record, changes: Record) -> str:
    return json.dumps(
        {
            key: value
            for key, value in (defaults | changes).items()
            if value is not ABSENT
        }
    )


def make_record(
    source: str = OPENWEATHERMAP, observed: datetime = MIDNIGHT, **changes: Any
) -> str:
    """Build a flat provider record as JSON."""
    common_fields = {
        "city": "Alda",
        "country": "XT",
        "lat": 1.0,
        "lon": 2.0,
        "temp_c": 20.0,
        "humidity": 50,
    }
    common_fields |= {"pressure_hpa": 1000, "condition": "clear", "raw": {"cod": 200}}
    if source == WEATHERAPI:
        provider_fields = {
            "obs_time_utc": f"{observed + timedelta(hours=7):%Y-%m-%d %H:%M}",
            "wind_kph": 36,
        }
    else:
        provider_fields = {"dt": int(observed.timestamp()), "wind_speed": 3.0}
    return as_json(common_fields | provider_fields, changes)


def payload(temp: Any = 20.0, **changes: Any) -> str:
    """Build a nested OpenWeatherMap JSON payload."""
    location = {
        "name": "Alda",
        "sys": {"country": "XT"},
        "coord": {"lat": 1.0, "lon": 2.0},
    }
    weather = {
        "main": {"temp": temp, "humidity": 50, "pressure": 1000},
        "weather": [{"description": "clear"}],
    }
    return as_json(
        {
            **location,
            **weather,
            "wind": {"speed": 3.0},
            "dt": int(MIDNIGHT.timestamp()),
        },
        changes,
    )


def poll(seq: int, body: str | None, **changes: Any) -> Record:
    response = {"source": OPENWEATHERMAP, "city": "Alda", "status": 200, "body": body}
    return {
        "seq": seq,
        "cycle_id": 1,
        "ingest_ts": time_at(12, seq),
        **response,
    } | changes


def make_response(response_id: int, body: str | None, **changes: Any) -> Record:
    return {"response_id": response_id, **poll(response_id, body, **changes)}


def observation(
    seq: int, observed: datetime = MIDNIGHT, temp_c: float | None = 20.0, **changes: Any
) -> Record:
    key = {"source": OPENWEATHERMAP, "city": "Alda", "obs_time_utc": observed}
    values = {
        "temp_c": temp_c,
        "humidity": 50.0,
        "pressure_hpa": 1000.0,
        "wind_speed_ms": 3.0,
        "condition": "clear",
    }
    return {
        **key,
        **values,
        "obs_type": "current",
        "ingest_ts": observed + timedelta(minutes=5),
        "seq": seq,
    } | changes


def make_message(
    offset: int, event_time: datetime, appended: datetime | None = None, **changes: Any
) -> Record:
    """Build a record for the five-field message topic."""
    fields = {"city": "Alda", "temperature": 20.0, "humidity": 50, "weather": "clear"}
    payload_json = as_json(
        {**fields, "timestamp": event_time.replace(tzinfo=None).isoformat()}, changes
    )
    position = {"topic": MESSAGE_TOPIC, "partition_no": 0, "log_offset": offset}
    return {**position, "appended_at": appended or event_time, "payload": payload_json}


def make_arrow_table(rows: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Record | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_landing_file(
    directory: Path, rows: Iterable[Record] | pa.Table, schema: StructType | None = None
) -> str:
    """Write a Parquet file with a later modification time than the previous ones, and return its directory."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    file = directory / f"landed-{file_index:03d}.parquet"
    pq.write_table(rows if schema is None else make_arrow_table(rows, schema), file)
    os.utime(file, (MIDNIGHT.timestamp() + file_index,) * 2)
    return str(directory)


def write_data_dir(directory: Path, **tables: Iterable[Record]) -> str:
    """Write all standard tables to a data directory, leaving unspecified tables empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def collect_records(df: DataFrame) -> list[Record]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    values = [
        tuple(row.values()) for row in collect_records(df.select(*columns or "*"))
    ]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def evaluate(
    spark: SparkSession,
    expression: Column,
    inputs: Iterable[Any],
    data_type: str = "string",
) -> Mapping[Any, Any]:
    """Evaluate an expression over the `value` column and map each input to its result."""
    result_df = make_df(
        spark, [(value,) for value in inputs], f"value {data_type}"
    ).select("value", expression.alias("result"))
    return {row["value"]: row["result"] for row in collect_records(result_df)}


def data_files(directory: Path) -> set[str]:
    """Return the relative paths of data files, skipping the hidden and metadata paths that readers ignore."""
    paths = [
        file.relative_to(directory) for file in directory.rglob("*") if file.is_file()
    ]
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
