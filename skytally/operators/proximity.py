"""Geospatial neighbour search and clustering that avoid all-pairs joins, even in dense areas.

Places are rows of `(place, lat, lon)` with distinct names. All results are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import AXES, distance_km
from skytally.operators.cells import (
    grid_cell_id,
    find_neighbour_cells,
    explode_to_cells,
    cell_side_for_distance,
    with_cartesian_coords,
    with_home_cell,
)
from skytally.operators.components import connected_components
from skytally.session import materialize

_MIN_SEARCH_RADIUS_KM = 0.02


def _distance_to(other: Column) -> Column:
    return distance_km(F.col("lat"), F.col("lon"), other["lat"], other["lon"])


def nearest_places(places: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each place's `k` nearest neighbours within the radius, ranked by distance in whole metres, then name.

    Places with identical coordinates share one search, and only the first `k + 1` by name are
    candidate neighbours. Each search radius shrinks to cover a surrounding cell known to contain
    enough places, so higher density narrows the search instead of multiplying the candidates.
    """
    name_rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("place"))
    candidates = materialize(
        with_cartesian_coords(places)
        .withColumn("name_no", name_rank)
        .filter(F.col("name_no") <= k + 1)
    )
    max_level = max(0, math.floor(math.log2(radius_km / _MIN_SEARCH_RADIUS_KM)))
    radii_km = [radius_km / 2**level for level in range(max_level + 1)]

    search_radius = F.col("reach")
    bounding_box = {
        axis: (F.col(axis) - search_radius, F.col(axis) + search_radius)
        for axis in AXES
    }
    search_cells = explode_to_cells(
        with_cartesian_coords(_choose_search_radii(candidates, k, radii_km)),
        bounding_box,
        2 * search_radius,
        "cell",
    )
    candidate_cells = candidates.withColumn("reach", F.explode(F.lit(radii_km))).select(
        "reach",
        grid_cell_id(2 * search_radius).alias("cell"),
        F.col("place").alias("neighbour"),
        F.struct("lat", "lon").alias("at"),
    )

    def rank_by_distance(*partition_cols: str) -> Column:
        metres = F.floor(F.col("distance_km") * 1000 + 0.5)
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(metres, "neighbour")
        )

    nearest_to_position = (
        search_cells.join(candidate_cells, ["cell", "reach"])
        .withColumn("distance_km", _distance_to(F.col("at")))
        .filter(F.col("distance_km") <= search_radius)
        .select(
            "lat",
            "lon",
            "neighbour",
            "distance_km",
            rank_by_distance("lat", "lon").alias("rank"),
        )
        .filter(F.col("rank") <= k + 1)
    )
    return (
        places.join(nearest_to_position, ["lat", "lon"])
        .filter(F.col("place") != F.col("neighbour"))
        .select(
            "place",
            rank_by_distance("place").alias("neighbour_no"),
            "neighbour",
            "distance_km",
        )
        .filter(F.col("neighbour_no") <= k)
    )


def _choose_search_radii(
    candidates: DataFrame, k: int, radii_km: list[float]
) -> DataFrame:
    """For each position, pick the smallest radius covering a surrounding cell with over `k` places, else the largest."""
    resolutions = F.array(
        *[
            F.struct(
                F.lit(km).alias("reach"),
                F.lit(cell_side_for_distance(km)).alias("side"),
            )
            for km in radii_km
        ]
    )
    gridded_places = candidates.select("*", F.inline(resolutions)).withColumn(
        "cell", grid_cell_id(F.col("side"))
    )
    dense_cells = (
        gridded_places.groupBy("cell", "reach").count().filter(F.col("count") > k)
    )
    return (
        gridded_places.filter("name_no = 1")
        .join(dense_cells, ["cell", "reach"], "left")
        .filter(F.col("count").isNotNull() | (F.col("reach") == max(radii_km)))
        .groupBy("lat", "lon")
        .agg(F.min("reach").alias("reach"))
    )


def find_connected_areas(
    place_periods: DataFrame, places: DataFrame, radius_km: float
) -> DataFrame:
    """Label each `(place, period)` row with `area`, its connected component when places within the radius are linked.

    All members of a cell are within the radius of each other, so the graph's nodes are cells. Two
    cells share an edge if any pair of their members is within the radius in the same period.
    """
    gridded_places = with_home_cell(places, radius_km)
    members = materialize(
        place_periods.join(gridded_places, "place").select(
            "place", "period", "lat", "lon", "home"
        )
    )
    other_members = members.selectExpr(
        "home AS other_cell", "period AS other_period", "struct(lat, lon) AS other"
    )
    join_condition = [
        F.col("cell") == F.col("other_cell"),
        F.col("period") == F.col("other_period"),
        _distance_to(F.col("other")) <= radius_km,
    ]

    def node_id(cell_col: str) -> Column:
        return F.struct("period", F.col(cell_col).alias("cell"))

    edges = (
        find_neighbour_cells(gridded_places, radius_km)
        .filter("cell > home")
        .join(members.select("place", "period"), "place")
        .join(other_members, join_condition, "left_semi")
        .select(node_id("home").alias("a"), node_id("cell").alias("b"))
    )
    areas = connected_components(edges).selectExpr(
        "node.cell AS home", "node.period", "component.cell AS area"
    )
    return members.join(areas, ["home", "period"], "left").selectExpr(
        "place", "period", "coalesce(area, home) AS area"
    )
