"""Per-city time zone lookup and conversion using the cities reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.functions.times import (
    DEFAULT_ZONE,
    MINUTE,
    is_known_zone,
    local_to_utc,
    to_micros,
    micros_between,
)
from skytally.operators.joins import LookupTable
from skytally.plans.ingestion.normalize import parse_successful_polls
from skytally.schemas import WEATHERAPI


def with_city_zone(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city's time zone as `tz_name`, falling back to the default if it is missing or invalid."""
    zone_lookup = LookupTable(
        cities.filter(is_known_zone(F.col("tz_name"))).select("city", "tz_name"),
        ["city"],
    )
    return zone_lookup.attach(df).fillna({"tz_name": DEFAULT_ZONE})


def convert_local_times(polls: DataFrame, cities: DataFrame) -> DataFrame:
    """Convert weatherapi times to UTC using each city's zone, with the difference in minutes from the default zone."""
    records = parse_successful_polls(
        polls.filter(F.col("source") == WEATHERAPI),
        {"city": doc.TEXT, "obs_time_utc": doc.TEXT},
    )
    local_times = records.selectExpr(
        "seq", "record.city", "record.obs_time_utc AS local_time"
    )
    shift_minutes = micros_between(
        local_to_utc(F.col("local_time")), "obs_time_utc"
    ) / to_micros(MINUTE)
    return (
        with_city_zone(local_times.distinct(), cities)
        .withColumn("obs_time_utc", local_to_utc(F.col("local_time"), F.col("tz_name")))
        .select(
            "seq",
            "city",
            "local_time",
            "tz_name",
            "obs_time_utc",
            shift_minutes.cast("int").alias("shift_minutes"),
        )
    )
