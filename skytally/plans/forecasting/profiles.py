"""Forecast from a single message, using its city's daily temperature profile learned from the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import hour_number, hour_of_day
from skytally.operators.joins import LookupTable
from skytally.plans.analytics.readings import (
    latest_city_readings,
    hourly_temperatures,
    value_at_hour_offset,
)
from skytally.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from skytally.sources.tables import read_table
from skytally.storage import writes
from skytally.storage.lake import read_observations

HORIZON = 3

# Prior weight of the network-wide profile, in equivalent days of a city's own history.
_NETWORK_WEIGHT_DAYS = 1.0

_CITY_PROFILE_SCHEMA = schema_of(
    city=TEXT, hour_of_day=INT, days=LONG, normal_temp_c=DOUBLE, usual_change=DOUBLE
)
_NETWORK_PROFILE_SCHEMA = schema_of(
    hour_of_day=INT, network_change=DOUBLE, reversion=DOUBLE
)


def train_profile_model(
    spark: SparkSession, observations_path: str, model_root: str
) -> None:
    """Train a model of the three-hour temperature change per city and hour of day, and save it as two tables.

    `cities` holds each city's mean temperature and mean change. `network` holds the mean change across all
    cities and `reversion`, the mean-reversion coefficient: the additional change per degree above a city's mean.
    """
    hourly = hourly_temperatures(
        latest_city_readings(read_observations(spark, observations_path))
    )
    city_profiles = (
        hourly.withColumn(
            "change", value_at_hour_offset("temp_c", HORIZON) - F.col("temp_c")
        )
        .dropna(subset=["change"])
        .groupBy("city", hour_of_day(F.col("hour_no")).alias("hour_of_day"))
        .agg(
            F.count("*").alias("days"),
            F.avg("temp_c").alias("normal_temp_c"),
            F.avg("change").alias("usual_change"),
            F.covar_pop("temp_c", "change").alias("covariance"),
            F.var_pop("temp_c").alias("variance"),
        )
    )
    network_profile = (
        writes.create(city_profiles, f"{model_root}/cities")
        .groupBy("hour_of_day")
        .agg(
            F.expr("sum(days * usual_change) / sum(days) AS network_change"),
            F.expr("sum(days * covariance) / (sum(days * variance) + 1) AS reversion"),
        )
    )
    writes.create(network_profile, f"{model_root}/network")


class ProfileModel:
    """A saved profile model, loaded for scoring."""

    def __init__(self, spark: SparkSession, model_root: str):
        self._cities = LookupTable(
            read_table(spark, f"{model_root}/cities", _CITY_PROFILE_SCHEMA),
            ["city", "hour_of_day"],
        )
        self._network = LookupTable(
            read_table(spark, f"{model_root}/network", _NETWORK_PROFILE_SCHEMA),
            ["hour_of_day"],
        )

    def predict(self, messages: DataFrame) -> DataFrame:
        """Add `forecast_temperature` for three hours after `event_time`. Unknown cities fall back to the network profile."""
        enriched = messages.withColumn(
            "hour_of_day", hour_of_day(hour_number("event_time"))
        )
        for profile in (self._cities, self._network):
            enriched = profile.attach(enriched)
        city_weight = F.col("days") / (F.col("days") + _NETWORK_WEIGHT_DAYS)
        blended_change = city_weight * F.col("usual_change") + (
            1 - city_weight
        ) * F.col("network_change")
        forecast = (
            F.col("temperature")
            + blended_change
            + F.col("reversion") * F.col("anomaly")
        )
        return (
            enriched.withColumn(
                "anomaly", F.col("temperature") - F.col("normal_temp_c")
            )
            .fillna(
                0, ["days", "usual_change", "network_change", "reversion", "anomaly"]
            )
            .select(*messages.columns, forecast.alias("forecast_temperature"))
        )
