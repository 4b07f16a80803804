"""Cleaned time series used as input to all analytics.

Hourly series have at most one row per city and clock hour, however often the city is polled. That
is under 9,000 rows a year, so a window partitioned by city stays small even for the busiest city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from skytally.functions.measures import is_plausible
from skytally.functions.times import hour_number, hour_start
from skytally.plans.ingestion.merge import get_latest_observations
from skytally.sources.tables import load


def latest_city_readings(lake: DataFrame) -> DataFrame:
    """Return the latest version of each reading with a non-null city."""
    return get_latest_observations(lake.filter(F.col("city").isNotNull()))


def filter_valid_temperatures(readings: DataFrame) -> DataFrame:
    """Keep readings with a physically plausible temperature."""
    return readings.filter(is_plausible("temp_c"))


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return `(city, hour_no, temp_c)`: the mean valid temperature per city and UTC hour, across all sources."""
    by_city_hour = filter_valid_temperatures(readings).groupBy(
        "city", hour_number("obs_time_utc").alias("hour_no")
    )
    return by_city_hour.agg(F.avg("temp_c").alias("temp_c"))


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated readings from the observation lake in `data_dir`."""
    return latest_city_readings(load(spark, data_dir, "observation_lake"))


def load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly mean temperatures from the observation lake in `data_dir`."""
    return hourly_temperatures(load_readings(spark, data_dir))


def hour_timestamp(name: str = "hour_start") -> Column:
    """Convert `hour_no` to the timestamp at the start of that hour."""
    return hour_start(F.col("hour_no")).alias(name)


def city_hour_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by hour."""
    return Window.partitionBy("city").orderBy("hour_no")


def value_at_hour_offset(column: str, hours: int) -> Column:
    """Return the city's value exactly `hours` later (earlier if negative), or null if that hour has no row."""
    return F.max(column).over(city_hour_window().rangeBetween(hours, hours))
