"""Nearest-neighbour search, imputation, outlier detection and clustering for cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import is_valid_position
from skytally.functions.measures import difference, mentions_rain
from skytally.functions.times import hour_number, hour_start
from skytally.operators.medians import neighbour_medians
from skytally.operators.proximity import find_connected_areas, nearest_places
from skytally.session import materialize


def get_city_locations(cities: DataFrame) -> DataFrame:
    """Return the registered cities that have valid coordinates, as `(place, lat, lon)`."""
    return cities.filter(is_valid_position(F.col("lat"), F.col("lon"))).selectExpr(
        "city AS place", "lat", "lon"
    )


def find_nearest_neighbours(
    cities: DataFrame, count: int = 5, radius_km: float = 50.0
) -> DataFrame:
    """Return each city's nearest neighbours, whose readings serve as a fallback when its own feed fails."""
    return nearest_places(
        get_city_locations(cities), count, radius_km
    ).withColumnRenamed("place", "city")


def estimate_missing_hours(hourly: DataFrame, cities: DataFrame) -> DataFrame:
    """Impute each city's missing hourly temperatures where at least one of its nearest neighbours has data.

    The estimate is the city's own mean plus its neighbours' average deviation from their means in that hour.
    """
    with_means = materialize(
        hourly.withColumn(
            "mean_temp_c", F.avg("temp_c").over(Window.partitionBy("city"))
        )
    )
    anomalies = with_means.selectExpr(
        "city AS neighbour", "hour_no", "temp_c - mean_temp_c AS anomaly"
    )
    return (
        find_nearest_neighbours(cities)
        .join(with_means.select("city", "mean_temp_c").distinct(), "city")
        .join(anomalies.hint("merge"), "neighbour")
        .groupBy("city", "hour_no")
        .agg(
            F.avg(F.col("mean_temp_c") + F.col("anomaly")).alias("temp_c"),
            F.count("*").alias("neighbours"),
        )
        .join(with_means.hint("merge"), ["city", "hour_no"], "left_anti")
        .select(
            "city",
            hour_start(F.col("hour_no")).alias("hour_start"),
            "temp_c",
            "neighbours",
        )
    )


def find_spatial_outliers(
    hourly: DataFrame,
    cities: DataFrame,
    radius_km: float = 25.0,
    min_neighbours: int = 3,
    tolerance_c: float = 3.0,
) -> DataFrame:
    """Return the city hours whose anomaly differs from the median anomaly of nearby cities by at least `tolerance_c`.

    An anomaly is the hourly temperature minus the city's own mean, which cancels differences in altitude.
    """
    anomaly = F.col("temp_c") - F.avg("temp_c").over(Window.partitionBy("city"))
    anomalies = hourly.select(
        F.col("city").alias("place"),
        F.col("hour_no").alias("period"),
        anomaly.alias("value"),
    )
    return (
        neighbour_medians(anomalies, get_city_locations(cities), radius_km)
        .filter(F.col("neighbours") >= min_neighbours)
        .filter(F.abs(difference(F.col("value"), F.col("median"))) >= tolerance_c)
        .select(
            F.col("place").alias("city"),
            hour_start(F.col("period")).alias("hour_start"),
            F.col("value").alias("anomaly"),
            "neighbours",
            F.col("median").alias("neighbour_anomaly"),
        )
    )


def cluster_rain_areas(
    readings: DataFrame, cities: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Label each hour's rainy cities with their connected component's size and alphabetically first city name."""
    rainy_hours = (
        readings.filter(mentions_rain("condition"))
        .select(
            F.col("city").alias("place"), hour_number("obs_time_utc").alias("period")
        )
        .distinct()
    )
    members = materialize(
        find_connected_areas(rainy_hours, get_city_locations(cities), radius_km)
    )
    areas = members.groupBy("area", "period").agg(
        F.min("place").alias("area_name"), F.count("*").alias("area_size")
    )
    return members.join(areas, ["area", "period"]).select(
        hour_start(F.col("period")).alias("hour_start"),
        F.col("place").alias("city"),
        "area_name",
        "area_size",
    )
