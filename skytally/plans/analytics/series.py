"""Hourly time series analytics: rolling trends, gap filling, anomalies and condition transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import MIN_STDDEV, normalize_condition
from skytally.functions.times import hour_number, hour_of_day, hour_start
from skytally.plans.analytics.readings import (
    city_hour_window,
    value_at_hour_offset,
    hour_timestamp,
)


def rolling_trends(hourly: DataFrame) -> DataFrame:
    """Compute trailing 24-hour statistics and the 3-hour and 24-hour temperature changes, per city and hour."""
    window_24h = city_hour_window().rangeBetween(-23, 0)
    return hourly.select(
        "city",
        hour_timestamp(),
        "temp_c",
        F.count("*").over(window_24h).alias("hours_24h"),
        F.avg("temp_c").over(window_24h).alias("mean_24h"),
        F.min("temp_c").over(window_24h).alias("min_24h"),
        F.max("temp_c").over(window_24h).alias("max_24h"),
        (F.col("temp_c") - value_at_hour_offset("temp_c", -3)).alias("change_3h"),
        (F.col("temp_c") - value_at_hour_offset("temp_c", -24)).alias("change_24h"),
    )


def fill_short_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Fill gaps of up to `max_gap_hours` in the hourly temperatures by linear interpolation."""
    hours_to_next = F.lead("hour_no").over(city_hour_window()) - F.col("hour_no")
    temp_delta = F.lead("temp_c").over(city_hour_window()) - F.col("temp_c")
    hours_to_fill = F.when(
        F.col("span") <= max_gap_hours + 1, F.col("span") - 1
    ).otherwise(0)
    step = F.col("step")
    return (
        hourly.withColumns({"span": hours_to_next, "rise": temp_delta})
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "city",
            hour_start(F.col("hour_no") + step).alias("hour_start"),
            (
                F.col("temp_c")
                + F.when(step > 0, F.col("rise") * step / F.col("span")).otherwise(0)
            ).alias("temp_c"),
            (step > 0).alias("interpolated"),
        )
    )


def score_anomalies(hourly: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute each hourly temperature's z-score against the city's baseline for that hour of day."""
    baseline_window = Window.partitionBy("city", "hour_of_day")
    has_valid_baseline = (F.col("baseline_days") >= min_days) & (
        F.col("spread") >= MIN_STDDEV
    )
    return (
        hourly.withColumn("hour_of_day", hour_of_day(F.col("hour_no")))
        .select(
            "city",
            hour_timestamp(),
            "temp_c",
            F.count("*").over(baseline_window).alias("baseline_days"),
            F.avg("temp_c").over(baseline_window).alias("normal_temp_c"),
            F.stddev_samp("temp_c").over(baseline_window).alias("spread"),
        )
        .withColumn(
            "z_score",
            F.when(
                has_valid_baseline,
                (F.col("temp_c") - F.col("normal_temp_c")) / F.col("spread"),
            ),
        )
        .drop("spread")
    )


def transition_probabilities(readings: DataFrame) -> DataFrame:
    """Compute counts and probabilities of condition transitions between consecutive clock hours, per source."""
    states = (
        readings.withColumn("condition", normalize_condition("condition"))
        .filter(F.col("condition").isNotNull())
        .groupBy(hour_number("obs_time_utc").alias("hour_no"), "city", "source")
        .agg(F.max_by("condition", "obs_time_utc").alias("from_condition"))
    )
    series_window = Window.partitionBy("city", "source").orderBy("hour_no")
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("source", "from_condition")
    )
    return (
        states.withColumn("to_condition", F.lead("from_condition").over(series_window))
        .withColumn("next_hour_no", F.lead("hour_no").over(series_window))
        .filter("next_hour_no = hour_no + 1")
        .groupBy("source", "from_condition", "to_condition")
        .agg(F.count("*").alias("transitions"))
        .withColumn("probability", F.col("transitions") / total_outgoing)
    )
