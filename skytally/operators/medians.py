"""Exact per-period medians of each place's neighbours, without a pairwise join of places.

Neighbour values are collected once per grid cell, for a batch of periods at a time. A dense set of
places in range of every member of a cell is never collected in full: equal numbers of its lowest
and highest values cannot affect any median, so they are trimmed and only counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.evaluation import evaluate_once
from skytally.functions.geo import AXES, is_within_distance
from skytally.operators.cells import (
    grid_cell_id,
    find_neighbour_cells,
    cell_side_for_distance,
    with_home_cell,
)
from skytally.operators.joins import LookupTable
from skytally.session import materialize

_SLOT_COLUMNS = [f"slot_{index}" for index in range(24)]
_MIN_SIDE_KM = 0.01

# Using NaN instead of null keeps arrays as primitive doubles, which Spark filters and sorts much faster.
_MISSING_VALUE = math.nan


def neighbour_medians(
    values: DataFrame,
    places: DataFrame,
    radius_km: float,
    crowd_from: int = 200,
    most_on_rim: int = 2000,
) -> DataFrame:
    """For each `(place, period, value)` row, add the count of `neighbours` with a value that period and their `median`.

    `crowd_from` and `most_on_rim` limit how many values are collected into one row. They do not affect the result.
    """
    gridded_places, candidates = build_adaptive_grid(
        places, radius_km, crowd_from, most_on_rim
    )
    # Force a sort-merge join: Spark cannot tell that the cells are the small side and would broadcast the pivoted values.
    pivoted = materialize(_pivot_periods(values)).hint("merge")
    neighbour_values = _collect_neighbour_values(
        pivoted, gridded_places, candidates.filter(~F.col("in_crowd")), radius_km
    )
    dense_lookup = LookupTable(
        materialize(
            _dense_cell_median_candidates(pivoted, candidates.filter("in_crowd"))
        ),
        ["home", "period"],
    )

    def get_excluding_self(index: Column) -> Column:
        element = F.get("near", index)
        return F.when(element < F.col("value"), element).otherwise(
            F.get("near", index + 1)
        )

    other_count = F.size("near") - 1
    median = (
        get_excluding_self(F.shiftright(other_count - 1, 1))
        + get_excluding_self(F.shiftright(other_count, 1))
    ) / 2
    values_in_range = F.expr("coalesce(singles, array()) || coalesce(middle, array())")
    sorted_values = F.sort_array(F.array_remove(values_in_range, _MISSING_VALUE))
    return (
        dense_lookup.attach(neighbour_values)
        .withColumn("near", evaluate_once(sorted_values))
        .select(
            "place",
            "period",
            "value",
            (other_count + 2 * F.coalesce("trimmed", F.lit(0))).alias("neighbours"),
            F.when(other_count > 0, median).alias("median"),
        )
    )


def build_adaptive_grid(
    places: DataFrame, radius_km: float, crowd_from: int, most_on_rim: int
) -> tuple[DataFrame, ...]:
    """Return the places with their `home` cell, and each cell's candidate neighbours with `in_crowd` and `rim_size`.

    `in_crowd` marks a cell's dense set: the candidates known to be in range of all its members, if there are
    at least `crowd_from` of them. `rim_size` counts the boundary candidates, which need a distance check.

    The boundary zone is about as wide as the cell, so cells with over `most_on_rim` boundary candidates are
    subdivided until they meet that limit, or until their members are within a few metres of each other.
    """
    side_km = cell_side_for_distance(radius_km / 2)
    always_in_range = F.col("certain")
    gridded_places = with_home_cell(places, radius_km / 2)
    while True:
        candidates = materialize(find_neighbour_cells(gridded_places, radius_km))
        counts = candidates.groupBy("cell").agg(
            F.count_if(always_in_range).alias("crowd"),
            F.count_if(~always_in_range).alias("rim_size"),
        )
        cells_to_split = counts.filter(F.col("rim_size") > most_on_rim).selectExpr(
            "cell AS home", "rim_size"
        )
        side_km = side_km / 2
        if side_km < _MIN_SIDE_KM or cells_to_split.isEmpty():
            in_dense_set = always_in_range & (F.col("crowd") >= crowd_from)
            return gridded_places, candidates.join(counts, "cell").withColumn(
                "in_crowd", in_dense_set
            )
        refined_cell = F.when(F.col("rim_size").isNull(), F.col("home")).otherwise(
            F.xxhash64("home", grid_cell_id(side_km))
        )
        gridded_places = materialize(
            gridded_places.join(cells_to_split, "home", "left")
            .withColumn("home", refined_cell)
            .drop("rim_size")
        )


def _pivot_periods(values: DataFrame) -> DataFrame:
    """Pivot to one row per place and batch of periods starting at `first_period`, with a column per period."""
    slot_expr = f"pmod(period, {len(_SLOT_COLUMNS)})"
    slot_aggs = [
        F.coalesce(
            F.expr(f"max(IF({slot_expr} = {offset}, value, NULL))"),
            F.lit(_MISSING_VALUE),
        ).alias(name)
        for offset, name in enumerate(_SLOT_COLUMNS)
    ]
    return values.groupBy("place", F.expr(f"period - {slot_expr} AS first_period")).agg(
        *slot_aggs
    )


def _unpivot_periods(
    pivoted: DataFrame, id_cols: list[str], template: str
) -> DataFrame:
    """Unpivot to one row per period with a value. `{slot}` in the SQL `template` becomes that period's column name."""
    period_structs = [
        f"struct(first_period + {offset} AS period, {template.format(slot=name)})"
        for offset, name in enumerate(_SLOT_COLUMNS)
    ]
    return pivoted.selectExpr(
        *id_cols, f"inline(array({', '.join(period_structs)}))"
    ).filter("NOT isnan(value)")


def _collect_neighbour_values(
    pivoted: DataFrame,
    gridded_places: DataFrame,
    candidates: DataFrame,
    radius_km: float,
) -> DataFrame:
    """Return each value with `singles`, the same period's in-range values from outside the dense set.

    The array may include NaNs and the place's own value.
    """
    values_by_cell = (
        candidates.join(pivoted, "place")
        .groupBy(F.col("cell").alias("home"), "first_period")
        .agg(F.collect_list(F.struct(*AXES, *_SLOT_COLUMNS)).alias("around"))
    )
    members = (
        gridded_places.join(pivoted, "place")
        .join(values_by_cell, ["home", "first_period"], "left")
        .withColumn(
            "near",
            evaluate_once(
                F.filter(
                    "around", lambda candidate: is_within_distance(candidate, radius_km)
                )
            ),
        )
    )
    return _unpivot_periods(
        members, ["place", "home"], "{slot} AS value, near.{slot} AS singles"
    )


def _dense_cell_median_candidates(
    pivoted: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the `middle` values of the dense set and the count `trimmed` from each end, per cell and period.

    Enough values are kept to contain the median for any subset of boundary candidates and any excluded member.
    """
    rank_window = Window.partitionBy("cell", "period").orderBy("value")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _unpivot_periods(
            candidates.join(pivoted, "place"), ["cell", "rim_size"], "{slot} AS value"
        )
        .withColumns(
            {
                "rank": F.row_number().over(rank_window),
                "size": F.count("*").over(unbounded_window),
            }
        )
        .withColumn("trimmed", F.expr("greatest(size - rim_size - 3, 0) div 2"))
        .filter("rank > trimmed AND rank <= size - trimmed")
        .groupBy(F.col("cell").alias("home"), "period", "trimmed")
        .agg(F.collect_list("value").alias("middle"))
    )
