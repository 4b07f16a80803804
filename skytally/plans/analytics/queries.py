"""Analytics queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.analytics import heat, providers, series, sketches, summaries
from skytally.plans.analytics.readings import load_hourly, load_readings
from skytally.session import new_workspace_path
from skytally.sources.tables import load, table_path


def _load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.aggregate_daily_temperatures(load_readings(spark, data_dir))


def hourly_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly weather table in a new workspace."""
    return summaries.build_hourly_table(
        spark,
        table_path(data_dir, "observation_lake"),
        new_workspace_path(spark, "hourly"),
    )


def daily_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extremes, peak time and hours of rain per city and local calendar day."""
    return summaries.aggregate_local_daily_weather(
        load_readings(spark, data_dir), load(spark, data_dir, "cities")
    )


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily temperatures to province, country and network level."""
    return summaries.roll_up_regions(
        _load_daily(spark, data_dir), load(spark, data_dir, "cities")
    )


def rolling_weather_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature statistics and short-term changes."""
    return series.rolling_trends(load_hourly(spark, data_dir))


def fill_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperatures, interpolated across gaps of up to six hours."""
    return series.fill_short_gaps(load_hourly(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly temperatures against each city's baseline for the hour of day."""
    return series.score_anomalies(load_hourly(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour transition probabilities between weather conditions."""
    return series.transition_probabilities(load_readings(spark, data_dir))


def hottest_cities_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hottest cities for each day."""
    return heat.rank_hottest(_load_daily(spark, data_dir))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive days that reached 35 degrees Celsius."""
    return heat.find_heat_spells(_load_daily(spark, data_dir))


def heat_stress_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily peak heat index and hours at each heat stress level."""
    return heat.measure_heat_stress(load_readings(spark, data_dir))


def pair_provider_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each weatherapi reading to the nearest openweathermap reading within 30 minutes."""
    return providers.pair_nearest(load_readings(spark, data_dir))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, error and correlation between the providers' temperatures, per city."""
    return providers.measure_agreement(load_readings(spark, data_dir))


def blended_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both providers into one hourly temperature per city, correcting for bias when one is missing."""
    return providers.blend_temperatures(load_readings(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature quantiles across the network."""
    return sketches.temperature_quantiles(load_readings(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct city and reading counts for the lake, with exact row counts."""
    return sketches.distinct_counts(load(spark, data_dir, "observation_lake"))


def approx_most_polled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cities use the largest share of each provider's API quota."""
    return sketches.most_polled_cities(load(spark, data_dir, "provider_polls"))
