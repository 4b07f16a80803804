"""City temperatures interpolated onto a regular latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, distance_km
from skytally.plans.analytics.readings import hour_timestamp
from skytally.plans.spatial.neighbours import get_city_locations


def find_nearby_nodes(
    places: DataFrame, radius_km: float, per_degree: int
) -> DataFrame:
    """Return the grid nodes within the radius of each place, enumerating its bounding box to avoid a join."""
    lat, lon = F.col("lat"), F.col("lon")
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    # A circle that contains a pole spans all longitudes.
    lon_delta = F.when(F.abs(lat) + lat_delta >= 90, 180.0).otherwise(
        F.degrees(
            F.asin(
                F.least(math.sin(angular_radius) / F.cos(F.radians(lat)), F.lit(1.0))
            )
        )
    )
    lat_indices = F.sequence(
        F.floor(F.greatest(lat - lat_delta, F.lit(-90.0)) * per_degree),
        F.ceil(F.least(lat + lat_delta, F.lit(90.0)) * per_degree),
    )
    lon_offset = 180 * per_degree
    west = F.floor((lon - lon_delta) * per_degree)
    lon_indices = F.sequence(
        west, F.least(F.ceil((lon + lon_delta) * per_degree), west + 2 * lon_offset - 1)
    )
    return (
        places.withColumn("lat_index", F.explode(lat_indices.cast("array<int>")))
        .withColumn("column", F.explode(lon_indices.cast("array<int>")))
        .withColumn(
            "lon_index",
            F.pmod(F.col("column") + lon_offset, F.lit(2 * lon_offset)) - lon_offset,
        )
        .withColumn(
            "km",
            distance_km(
                lat,
                lon,
                F.col("lat_index") / per_degree,
                F.col("lon_index") / per_degree,
            ),
        )
        .filter(F.col("km") <= radius_km)
        .select("place", "lat_index", "lon_index", "km")
    )


def interpolate(
    hourly: DataFrame, cities: DataFrame, radius_km: float = 30.0, per_degree: int = 4
) -> DataFrame:
    """Average the temperatures of nearby cities per hour and grid node, weighted by inverse squared distance."""
    weights = find_nearby_nodes(
        get_city_locations(cities), radius_km, per_degree
    ).selectExpr(
        "place AS city",
        "lat_index",
        "lon_index",
        "1 / pow(greatest(km, 1), 2) AS weight",
    )
    return (
        hourly.join(weights, "city")
        .groupBy(hour_timestamp(), "lat_index", "lon_index")
        .agg(
            F.count("*").alias("city_count"),
            F.expr("sum(weight * temp_c) / sum(weight)").alias("temp_c"),
        )
    )
