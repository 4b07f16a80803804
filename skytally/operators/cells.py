"""A spatial index of places on a 3D Cartesian grid, which needs no special cases at the poles or the antimeridian.

Places are `(place, lat, lon)` rows with unique names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import AXES, chord_km, to_cartesian

# Tolerance for cell-level checks, so that borderline cases are always decided by the exact distance.
_MARGIN_KM = 0.002


def with_cartesian_coords(places: DataFrame) -> DataFrame:
    """Add the Cartesian coordinate columns `x`, `y` and `z`."""
    return places.withColumns(to_cartesian(F.col("lat"), F.col("lon")))


def _pack_cell_id(indices: list[Column]) -> Column:
    return indices[0] * 2**42 + indices[1] * 2**21 + indices[2]


def grid_cell_id(side: Column | float) -> Column:
    """Return the id of the row's grid cell. Ids fit in 64 bits for side lengths down to about ten metres."""
    return _pack_cell_id([F.floor(F.col(axis) / side) for axis in AXES])


def cell_side_for_distance(distance_km: float) -> float:
    """Return a cell side length such that any two places in a cell are less than `distance_km` apart."""
    return chord_km(distance_km - _MARGIN_KM) / math.sqrt(3)


def explode_to_cells(
    df: DataFrame,
    bbox: dict[str, tuple[Column, Column]],
    side: Column | float,
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per grid cell that its bounding box overlaps."""
    exploded = df
    for axis, (low, high) in bbox.items():
        exploded = exploded.withColumn(
            f"step_{axis}",
            F.explode(F.sequence(F.floor(low / side), F.floor(high / side))),
        )
    return exploded.select(
        *df.columns,
        _pack_cell_id([F.col(f"step_{axis}") for axis in AXES]).alias(output_col),
    )


def with_home_cell(places: DataFrame, width_km: float) -> DataFrame:
    """Add Cartesian coordinates and `home`, the containing cell, whose members are all less than `width_km` apart."""
    return with_cartesian_coords(places).withColumn(
        "home", grid_cell_id(cell_side_for_distance(width_km))
    )


def find_neighbour_cells(indexed_places: DataFrame, radius_km: float) -> DataFrame:
    """Pair each place with every `cell` that may have members within `radius_km`; `certain` means all of them are.

    Each place matches a bounded number of cells, so the output grows linearly with the number of places.
    """
    low, high = (
        {axis: F.col(f"{bound}_{axis}") for axis in AXES} for bound in ("low", "high")
    )
    cell_bboxes = indexed_places.groupBy(F.col("home").alias("cell")).agg(
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    )
    buffered_bbox = {
        axis: (low[axis] - radius_km, high[axis] + radius_km) for axis in AXES
    }

    def euclidean_norm(deltas: list[Column]) -> Column:
        return F.sqrt(deltas[0] ** 2 + deltas[1] ** 2 + deltas[2] ** 2)

    min_dist = euclidean_norm(
        [
            F.greatest(low[axis] - F.col(axis), F.col(axis) - high[axis], F.lit(0.0))
            for axis in AXES
        ]
    )
    max_dist = euclidean_norm(
        [F.greatest(F.col(axis) - low[axis], high[axis] - F.col(axis)) for axis in AXES]
    )
    return (
        indexed_places.withColumn("block", grid_cell_id(2 * radius_km))
        .join(
            explode_to_cells(cell_bboxes, buffered_bbox, 2 * radius_km, "block"),
            "block",
        )
        .filter(min_dist <= chord_km(radius_km + _MARGIN_KM))
        .select(
            *indexed_places.columns,
            "cell",
            (max_dist <= chord_km(radius_km - _MARGIN_KM)).alias("certain"),
        )
    )
