"""Forecasting queries over a data directory. Trained models are saved to a new workspace."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.analytics.readings import load_hourly, load_readings
from skytally.plans.forecasting import baselines, climate, intervals, rain, temperature
from skytally.session import new_workspace_path
from skytally.sources.tables import table_path

TRAINING_CUTOFF = datetime(2025, 4, 3, tzinfo=UTC)


def forecast_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one and three hours ahead by extrapolating each city's trend over the last six hours."""
    return baselines.extend_trend(load_hourly(spark, data_dir))


def forecast_seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next 24 hours using exponential smoothing with daily seasonality."""
    return baselines.smooth_seasonally(load_hourly(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baselines per city and horizon."""
    return baselines.backtest(load_hourly(spark, data_dir))


def forecast_temperature_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a global model on data before the cutoff and return three-hour temperature forecasts for the holdout."""
    lake_path = table_path(data_dir, "observation_lake")
    return temperature.train_temperature_model(
        spark, lake_path, new_workspace_path(spark, "temperature-model"), cutoff
    )


def forecast_city_intervals(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return next-hour forecasts with 80% prediction intervals after the cutoff, using one model per city."""
    return intervals.forecast_with_intervals(load_hourly(spark, data_dir), cutoff)


def forecast_rain_probability(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on data before the cutoff and return each city's next-hour rain probability for the holdout."""
    lake_path = table_path(data_dir, "observation_lake")
    return rain.train_rain_model(
        spark, lake_path, new_workspace_path(spark, "rain-model"), cutoff
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four climate types by temperature and humidity."""
    return climate.cluster_climates(
        climate.compute_climate_features(load_readings(spark, data_dir))
    )
