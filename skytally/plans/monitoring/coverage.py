"""Monitor the lake's coverage, freshness and ingestion lag."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    hour_number,
    to_micros,
    micros_between,
    utc_date,
)
from skytally.operators.quantiles import exact_percentiles
from skytally.plans.collection.requests import cross_join_providers
from skytally.schemas import READING_KEY
from skytally.session import materialize


def _get_first_arrivals(lake: DataFrame) -> DataFrame:
    """Return each reading key with its earliest ingestion time as `arrival`."""
    return lake.groupBy(*READING_KEY).agg(F.min("ingest_ts").alias("arrival"))


def profile_ingestion_lag(
    lake: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Profile the lag in seconds from observation to first ingestion, per source and arrival date."""
    group_cols = ["source", "arrival_date"]
    lag = micros_between("obs_time_utc", "arrival").alias("lag")
    lags = materialize(
        _get_first_arrivals(lake).select(
            "source", utc_date("arrival").alias("arrival_date"), lag
        )
    )
    counts = lags.groupBy(*group_cols).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.count_if(F.col("lag") > to_micros(late_threshold)).alias("late"),
        F.max("lag").alias("max_lag"),
    )
    percentiles = exact_percentiles(
        lags, group_cols, "lag", {"median_lag": 50, "p95_lag": 95}
    )
    lag_seconds_cols = [
        (F.col(name) / to_micros(SECOND)).alias(name)
        for name in ("median_lag", "p95_lag", "max_lag")
    ]
    return counts.join(percentiles, group_cols).select(
        *group_cols, "readings", "early", "late", *lag_seconds_cols
    )


def find_gaps(lake: DataFrame, threshold_hours: int = 2) -> DataFrame:
    """Find gaps longer than `threshold_hours` per source and city, with the number of empty clock hours in each.

    A gap this long cannot fall within one clock hour, so only each hour's first and last times need sorting.
    """
    if threshold_hours < 1:
        raise ValueError("A gap is longer than at least one hour.")
    hourly_bounds = (
        lake.filter(F.col("city").isNotNull())
        .groupBy("source", "city", hour_number("obs_time_utc").alias("hour_no"))
        .agg(
            F.min("obs_time_utc").alias("first_time"),
            F.max("obs_time_utc").alias("last_time"),
        )
    )
    series_window = Window.partitionBy("city", "source").orderBy("hour_no")
    return hourly_bounds.select(
        "source",
        "city",
        F.col("last_time").alias("gap_start"),
        F.lead("first_time").over(series_window).alias("gap_end"),
        (F.lead("hour_no").over(series_window) - F.col("hour_no") - 1).alias(
            "empty_hours"
        ),
    ).filter(micros_between("gap_start", "gap_end") > to_micros(threshold_hours * HOUR))


def check_freshness(
    lake: DataFrame,
    cities: DataFrame,
    providers: DataFrame,
    checked_at: datetime,
    max_age_minutes: int = 120,
) -> DataFrame:
    """Classify each registered city and provider as 'fresh', 'stale' or 'never' (no data) as of `checked_at`."""
    now = F.lit(checked_at)
    latest = (
        lake.filter((F.col("ingest_ts") <= now) & (F.col("obs_time_utc") <= now))
        .groupBy("city", "source")
        .agg(F.max("obs_time_utc").alias("last_obs_time"))
    )
    age = F.col("age_minutes")
    return (
        cross_join_providers(cities.select("city"), providers.select("source"))
        .join(latest, ["city", "source"], "left")
        .withColumn(
            "age_minutes",
            floor_div(micros_between("last_obs_time", now), to_micros(MINUTE)),
        )
        .withColumn(
            "state",
            F.when(age.isNull(), "never")
            .when(age <= max_age_minutes, "fresh")
            .otherwise("stale"),
        )
    )


def find_clock_offsets(lake: DataFrame, min_readings: int = 12) -> DataFrame:
    """Find feeds whose timestamps are offset by whole hours, e.g. from parsing local time in the wrong time zone.

    A reading normally arrives within an hour of its observation time. A feed is reported if more than half
    of its readings share the same nonzero `hours_ahead`. A negative offset means the timestamps are behind.
    """
    feed_key = ["source", "city"]
    hours_ahead = -floor_div(micros_between("obs_time_utc", "arrival"), to_micros(HOUR))
    return (
        _get_first_arrivals(lake.filter(F.col("city").isNotNull()))
        .groupBy(*feed_key, hours_ahead.alias("hours_ahead"))
        .agg(F.count("*").alias("offset_readings"))
        .withColumn(
            "readings", F.sum("offset_readings").over(Window.partitionBy(*feed_key))
        )
        .filter("hours_ahead != 0 AND 2 * offset_readings > readings")
        .filter(F.col("readings") >= min_readings)
    )


def measure_redundant_polls(lake: DataFrame) -> DataFrame:
    """Compute the fraction of polls that wasted quota by refetching an existing reading, per source and city."""
    readings = (
        lake.filter(F.col("city").isNotNull())
        .groupBy(*READING_KEY)
        .agg(
            F.count_distinct("seq").alias("polls"), F.min("ingest_ts").alias("arrival")
        )
    )
    arrival_span_minutes = micros_between(
        F.min("arrival"), F.max("arrival")
    ) / to_micros(MINUTE)
    return readings.groupBy("source", "city").agg(
        F.sum("polls").alias("polls"),
        F.count("*").alias("readings"),
        (1 - F.count("*") / F.sum("polls")).alias("repeat_share"),
        F.try_divide(arrival_span_minutes, F.count("*") - 1).alias(
            "minutes_per_reading"
        ),
    )
