"""Weather aggregations by city and hour, by city and local date, and by region."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.measures import (
    mentions_rain,
    null_if_out_of_range,
    normalize_condition,
)
from skytally.functions.times import hour_number, local_date, utc_date
from skytally.plans.analytics.readings import (
    latest_city_readings,
    hour_timestamp,
    filter_valid_temperatures,
)
from skytally.plans.ingestion.zones import with_city_zone
from skytally.storage.lake import read_observations
from skytally.storage.tables import PartitionedTable, by_date


def _sum_and_count_aggs(measure: str) -> list[Column]:
    return [
        F.sum(null_if_out_of_range(measure)).alias(f"{measure}_sum"),
        F.count(null_if_out_of_range(measure)).alias(f"{measure}_count"),
    ]


def _pooled_mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count"))


def aggregate_hourly_weather(readings: DataFrame) -> DataFrame:
    """Compute statistics of in-range measures and the most frequent condition per city and UTC hour.

    Readings are pre-aggregated by source and condition, so only a few rows per city and hour are shuffled.
    """
    mean_measures = ("temp_c", "humidity", "pressure_hpa")
    partial_aggs = readings.groupBy(
        hour_number("obs_time_utc").alias("hour_no"),
        "city",
        "source",
        normalize_condition("condition").alias("condition"),
    ).agg(
        F.count("*").alias("readings"),
        F.min(null_if_out_of_range("temp_c")).alias("min_temp_c"),
        F.max(null_if_out_of_range("temp_c")).alias("max_temp_c"),
        F.max(null_if_out_of_range("wind_speed_ms")).alias("max_wind_ms"),
        *[
            agg_expr
            for measure in mean_measures
            for agg_expr in _sum_and_count_aggs(measure)
        ],
    )
    city_hour_window = Window.partitionBy("hour_no", "city")
    ranked = partial_aggs.withColumns(
        {
            "source_no": F.dense_rank().over(city_hour_window.orderBy("source")),
            "frequency": F.sum("readings").over(
                city_hour_window.orderBy("condition").rangeBetween(0, 0)
            ),
        }
    )
    condition_sort_key = F.when(
        F.col("condition").isNotNull(), F.struct(-F.col("frequency"), "condition")
    )
    hourly = ranked.groupBy("hour_no", "city").agg(
        F.sum("readings").alias("readings"),
        F.max("source_no").cast("long").alias("sources"),
        _pooled_mean("temp_c").alias("mean_temp_c"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        _pooled_mean("humidity").alias("mean_humidity"),
        _pooled_mean("pressure_hpa").alias("mean_pressure_hpa"),
        F.max("max_wind_ms").alias("max_wind_ms"),
        F.min(condition_sort_key)["condition"].alias("condition"),
    )
    return hourly.select(
        "city", hour_timestamp(), *hourly.drop("city", "hour_no").columns
    )


def build_hourly_table(
    spark: SparkSession,
    observations_path: str,
    hourly_path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the hourly weather table for an optional UTC date range, overwriting partitions that have observations."""
    hourly = aggregate_hourly_weather(
        latest_city_readings(
            read_observations(spark, observations_path, first_date, last_date)
        )
    )
    table = PartitionedTable(spark, hourly_path, hourly.schema, by_date("hour_start"))
    table.replace(hourly)
    return table.read()


def aggregate_local_daily_weather(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute temperature statistics, the time of the maximum and hours of rain per city and local date."""
    peak_sort_key = F.when(
        null_if_out_of_range("temp_c").isNotNull(),
        F.struct((-F.col("temp_c")).alias("coolness"), "obs_time_utc", "temp_c"),
    )
    hourly = (
        with_city_zone(readings, cities)
        .withColumn("local_date", local_date("obs_time_utc", F.col("tz_name")))
        .groupBy(hour_number("obs_time_utc"), "city", "local_date")
        .agg(
            F.min(null_if_out_of_range("temp_c")).alias("min_temp_c"),
            F.min(peak_sort_key).alias("peak"),
            F.max(mentions_rain("condition")).alias("wet"),
            *_sum_and_count_aggs("temp_c"),
        )
    )
    return hourly.groupBy("city", "local_date").agg(
        F.min("min_temp_c").alias("min_temp_c"),
        F.min("peak")["temp_c"].alias("max_temp_c"),
        _pooled_mean("temp_c").alias("mean_temp_c"),
        F.min("peak")["obs_time_utc"].alias("max_temp_time"),
        F.count("*").alias("hours_covered"),
        F.count_if("wet").alias("rain_hours"),
    )


def aggregate_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of valid temperatures per city and UTC date."""
    grouped = filter_valid_temperatures(readings).groupBy(
        "city", utc_date("obs_time_utc").alias("obs_date")
    )
    return grouped.agg(
        F.avg("temp_c").alias("mean_temp_c"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )


def roll_up_regions(daily: DataFrame, cities: DataFrame) -> DataFrame:
    """Roll up daily temperatures by province, by country and overall, weighting each city equally."""
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("province") == 1, "country")
        .otherwise("province")
    )
    grouping_sets = [
        ["obs_date", "country", "province"],
        ["obs_date", "country"],
        ["obs_date"],
    ]
    return (
        daily.join(cities.select("city", "country", "province"), "city", "left")
        .groupingSets(grouping_sets, "obs_date", "country", "province")
        .agg(
            level.alias("level"),
            F.count("*").alias("city_count"),
            F.avg("mean_temp_c").alias("mean_temp_c"),
            F.min("min_temp_c").alias("min_temp_c"),
            F.max("max_temp_c").alias("max_temp_c"),
        )
        .select(
            "obs_date",
            "level",
            "country",
            "province",
            "city_count",
            "mean_temp_c",
            "min_temp_c",
            "max_temp_c",
        )
    )
