"""Data quality checks for out-of-range values, stuck feeds and isolated spikes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.measures import (
    VALID_RANGES,
    difference,
    is_plausible,
    null_if_out_of_range,
)
from skytally.functions.times import DAY, HOUR, to_micros, micros_between, utc_date
from skytally.operators.sequences import collapse_runs, overlapping_slices, time_slices
from skytally.plans.analytics.readings import (
    latest_city_readings,
    filter_valid_temperatures,
)
from skytally.session import materialize
from skytally.storage import writes
from skytally.storage.lake import read_observations


def aggregate_measure_stats(readings: DataFrame) -> DataFrame:
    """Aggregate counts and min/max values per source, UTC date and measure.

    A reading with an out-of-range value is grouped separately and retained as `suspect`, so one scan of
    the lake serves both `profile_measures` and `find_out_of_range_readings`.
    """
    stats_exprs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(null_if_out_of_range(measure)).alias("valid_count"),
            (F.count("*") - F.count(measure)).alias("null_count"),
            (F.count(measure) - F.count(null_if_out_of_range(measure))).alias(
                "invalid_count"
            ),
            F.min(null_if_out_of_range(measure)).alias("min_valid"),
            F.max(null_if_out_of_range(measure)).alias("max_valid"),
        )
        for measure in VALID_RANGES
    ]
    invalid_reading = F.when(
        ~F.least(*map(is_plausible, VALID_RANGES)),
        F.struct("city", "obs_time_utc", "seq", *VALID_RANGES),
    )
    return (
        readings.groupBy(
            "source",
            utc_date("obs_time_utc").alias("obs_date"),
            invalid_reading.alias("suspect"),
        )
        .agg(F.array(*stats_exprs).alias("tallies"))
        .select("source", "obs_date", "suspect", F.inline("tallies"))
    )


def profile_measures(measure_stats: DataFrame) -> DataFrame:
    """Return valid, null and out-of-range counts and the valid min/max per source, UTC date and measure."""
    return measure_stats.groupBy("source", "obs_date", "measure").agg(
        *[
            F.sum(name).alias(name)
            for name in ("valid_count", "null_count", "invalid_count")
        ],
        F.min("min_valid").alias("min_valid"),
        F.max("max_valid").alias("max_valid"),
    )


def find_out_of_range_readings(measure_stats: DataFrame) -> DataFrame:
    """Return one row per reading and `measure` whose value is outside the physically valid range."""
    return measure_stats.filter(F.col("invalid_count") > 0).select(
        "source", "suspect.*", "measure"
    )


def check_quality(
    spark: SparkSession,
    observations_path: str,
    quarantine_path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Quarantine out-of-range readings in a new table and profile all measures, optionally for a UTC date range."""
    observations = read_observations(spark, observations_path, first_date, last_date)
    measure_stats = materialize(
        aggregate_measure_stats(latest_city_readings(observations))
    )
    writes.create(
        find_out_of_range_readings(measure_stats), quarantine_path, ["measure"]
    )
    return profile_measures(measure_stats)


def find_stuck_feeds(
    readings: DataFrame, min_readings: int = 4, min_duration: timedelta = 6 * HOUR
) -> DataFrame:
    """Find runs where a feed repeated the same temperature, humidity and pressure with new timestamps."""
    measures = ["temp_c", "humidity", "pressure_hpa"]
    sliced_readings = time_slices(readings.dropna(subset=measures), "obs_time_utc", DAY)
    runs = collapse_runs(
        sliced_readings,
        ["city", "source"],
        ["obs_time_utc"],
        measures,
        fewest_rows=min_readings,
    )
    return runs.select(
        "source",
        "city",
        F.col("first.obs_time_utc").alias("first_time"),
        F.col("last.obs_time_utc").alias("last_time"),
        F.col("length").alias("readings"),
        *measures,
    ).filter(micros_between("first_time", "last_time") >= to_micros(min_duration))


def find_spikes(
    readings: DataFrame,
    threshold_c: float = 8.0,
    max_gap: timedelta = 2 * HOUR,
    slice_length: timedelta = DAY,
) -> DataFrame:
    """Find temperatures at least `threshold_c` above both or below both adjacent readings, each within `max_gap`."""
    series_window = Window.partitionBy("city", "source", "slice_no").orderBy(
        "obs_time_utc"
    )
    neighbour_gap_micros = F.greatest(
        micros_between(F.lag("obs_time_utc").over(series_window), "obs_time_utc"),
        micros_between("obs_time_utc", F.lead("obs_time_utc").over(series_window)),
    )
    neighbour_cols = ["previous_temp_c", "next_temp_c"]
    is_upward_spike = (
        difference(F.col("temp_c"), F.greatest(*neighbour_cols)) >= threshold_c
    )
    is_downward_spike = (
        difference(F.least(*neighbour_cols), F.col("temp_c")) >= threshold_c
    )
    return (
        overlapping_slices(
            filter_valid_temperatures(readings), "obs_time_utc", slice_length, max_gap
        )
        .withColumns(
            {
                "previous_temp_c": F.lag("temp_c").over(series_window),
                "next_temp_c": F.lead("temp_c").over(series_window),
                "close_together": neighbour_gap_micros <= to_micros(max_gap),
            }
        )
        .dropna(subset=neighbour_cols)
        .filter(
            F.col("at_home")
            & F.col("close_together")
            & (is_upward_spike | is_downward_spike)
        )
        .select("source", "city", "obs_time_utc", "temp_c", *neighbour_cols)
    )
