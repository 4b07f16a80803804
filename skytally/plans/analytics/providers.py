"""Matching, blending and comparison of readings from the two weather providers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import MIN_STDDEV, error_metrics
from skytally.functions.times import (
    HOUR,
    MINUTE,
    hour_number,
    to_micros,
    micros_between,
)
from skytally.operators.sequences import overlapping_slices
from skytally.plans.analytics.readings import hour_timestamp, filter_valid_temperatures
from skytally.schemas import OPENWEATHERMAP, WEATHERAPI

_PROVIDERS = (WEATHERAPI, OPENWEATHERMAP)


def pair_nearest(
    readings: DataFrame,
    tolerance: timedelta = 30 * MINUTE,
    slice_length: timedelta = 12 * HOUR,
) -> DataFrame:
    """As-of join each weatherapi reading to the city's nearest openweathermap reading, taking the earlier on a tie.

    Both series are sorted together within each city and time slice, which avoids generating candidate pairs.
    """
    is_candidate = F.col("source") == OPENWEATHERMAP

    def last_candidate(sort_order: Column) -> Column:
        slice_window = Window.partitionBy("city", "slice_no").orderBy(
            sort_order, is_candidate.desc()
        )
        candidate = F.when(is_candidate, F.struct("obs_time_utc", "temp_c"))
        return F.last(candidate, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def match_within_tolerance(candidate_col: str) -> Column:
        gap_micros = F.abs(
            micros_between(f"{candidate_col}.obs_time_utc", "obs_time_utc")
        )
        return F.when(
            gap_micros <= to_micros(tolerance),
            F.struct(gap_micros.alias("gap"), F.col(candidate_col).alias("reading")),
        )

    provider_readings = readings.filter(F.col("source").isin(*_PROVIDERS))
    match = F.least(match_within_tolerance("before"), match_within_tolerance("after"))[
        "reading"
    ]
    return (
        overlapping_slices(provider_readings, "obs_time_utc", slice_length, tolerance)
        .withColumns(
            {
                "before": last_candidate(F.asc("obs_time_utc")),
                "after": last_candidate(F.desc("obs_time_utc")),
            }
        )
        .filter(F.col("at_home") & ~is_candidate)
        .select(
            "city",
            "obs_time_utc",
            "temp_c",
            match["obs_time_utc"].alias("match_time"),
            match["temp_c"].alias("match_temp_c"),
        )
    )


def _hourly_by_provider(readings: DataFrame) -> DataFrame:
    """Compute the mean temperature per city and UTC hour, pivoted to one column per provider."""
    means = [
        F.avg(F.when(F.col("source") == source, F.col("temp_c"))).alias(source)
        for source in _PROVIDERS
    ]
    return (
        filter_valid_temperatures(readings)
        .groupBy("city", hour_number("obs_time_utc").alias("hour_no"))
        .agg(*means)
    )


def blend_temperatures(readings: DataFrame) -> DataFrame:
    """Average the two providers' temperatures per city and hour.

    Hours with only one provider are adjusted by half the city's mean bias between the two, to avoid jumps in the series.
    """
    weatherapi_temp, owm_temp = (F.col(source) for source in _PROVIDERS)
    half_bias = F.coalesce(
        F.avg(weatherapi_temp - owm_temp).over(Window.partitionBy("city")) / 2,
        F.lit(0.0),
    )
    return (
        _hourly_by_provider(readings)
        .dropna(how="all", subset=_PROVIDERS)
        .select(
            "city",
            hour_timestamp(),
            F.coalesce(
                (weatherapi_temp + owm_temp) / 2,
                weatherapi_temp - half_bias,
                owm_temp + half_bias,
            ).alias("temp_c"),
            (
                weatherapi_temp.isNotNull().cast("int")
                + owm_temp.isNotNull().cast("int")
            ).alias("providers"),
        )
    )


def measure_agreement(readings: DataFrame) -> DataFrame:
    """Compute per-city error metrics and correlation of weatherapi's hourly temperatures against openweathermap's."""
    pairs = _hourly_by_provider(readings).dropna(subset=_PROVIDERS)
    stddevs = F.stddev_samp(WEATHERAPI), F.stddev_samp(OPENWEATHERMAP)
    can_correlate = (F.count("*") >= 3) & (F.least(*stddevs) >= MIN_STDDEV)
    correlation = F.try_divide(
        F.covar_samp(WEATHERAPI, OPENWEATHERMAP), stddevs[0] * stddevs[1]
    )
    return pairs.groupBy("city").agg(
        F.count("*").alias("paired_hours"),
        *error_metrics(F.col(WEATHERAPI) - F.col(OPENWEATHERMAP)),
        F.when(can_correlate, correlation).alias("correlation"),
    )
