"""Spatial queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.analytics.readings import load_hourly, load_readings
from skytally.plans.spatial import grid, neighbours
from skytally.sources.tables import load


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five nearest neighbours within 50 km."""
    return neighbours.find_nearest_neighbours(load(spark, data_dir, "cities"))


def stand_in_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each city's missing hourly temperatures from its nearest neighbours."""
    return neighbours.estimate_missing_hours(
        load_hourly(spark, data_dir), load(spark, data_dir, "cities")
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly temperature anomalies that are outliers relative to cities within 25 km."""
    return neighbours.find_spatial_outliers(
        load_hourly(spark, data_dir), load(spark, data_dir, "cities")
    )


def temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly temperatures onto a quarter-degree grid."""
    return grid.interpolate(
        load_hourly(spark, data_dir), load(spark, data_dir, "cities")
    )


def rain_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities reporting rain in each hour into connected areas."""
    return neighbours.cluster_rain_areas(
        load_readings(spark, data_dir), load(spark, data_dir, "cities")
    )
