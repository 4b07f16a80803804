"""Baseline forecasts that need no training, and a backtest of the naive methods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.measures import error_metrics
from skytally.functions.times import hour_of_day, hour_start
from skytally.plans.analytics.readings import (
    city_hour_window,
    value_at_hour_offset,
    hour_timestamp,
)


def extend_trend(
    hourly: DataFrame, window_hours: int = 6, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line over a trailing window for each city and hour, and extrapolate 1 and 3 hours ahead."""
    trailing_window = city_hour_window().rangeBetween(1 - window_hours, 0)
    trends = hourly.select(
        "city",
        hour_timestamp("origin_hour"),
        F.count("*").over(trailing_window).alias("points"),
        F.regr_slope("temp_c", "hour_no").over(trailing_window).alias("slope_per_hour"),
        F.avg("temp_c").over(trailing_window).alias("centre_temp_c"),
        (F.col("hour_no") - F.avg("hour_no").over(trailing_window)).alias(
            "hours_past_centre"
        ),
    )

    def extrapolate(hours: int) -> Column:
        temp_change = F.col("slope_per_hour") * (F.col("hours_past_centre") + hours)
        return (F.col("centre_temp_c") + temp_change).alias(f"forecast_{hours}h")

    fitted = trends.filter(F.col("points") >= min_points)
    return fitted.select(
        "city",
        "origin_hour",
        "points",
        "slope_per_hour",
        extrapolate(1),
        extrapolate(3),
    )


def smooth_seasonally(
    hourly: DataFrame,
    level_rate: float = 0.1,
    season_rate: float = 0.3,
    min_hours: int = 48,
    horizon: int = 24,
) -> DataFrame:
    """Forecast each city's next `horizon` hours by exponential smoothing with additive hour-of-day seasonality.

    The recurrence is sequential, so it folds over an array of each city's hourly means (about 200 KB per year).
    """

    def update_state(state: Column, observation: Column) -> Column:
        season_index = hour_of_day(observation["hour_no"])
        error = (
            observation["temp_c"] - state["level"] - F.get(state["terms"], season_index)
        )
        seasonal_terms = F.transform(
            state["terms"],
            lambda term, i: F.when(
                i == season_index, term + season_rate * error
            ).otherwise(term),
        )
        return F.struct(
            (state["level"] + level_rate * error).alias("level"),
            seasonal_terms.alias("terms"),
        )

    initial_state = F.struct(
        F.col("hours")[0]["temp_c"].alias("level"),
        F.array_repeat(F.lit(0.0), 24).alias("terms"),
    )
    target_hour_no = F.col("last_hour_no") + F.col("horizon")
    return (
        hourly.groupBy("city")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_no", "temp_c"))).alias("hours"),
            F.max("hour_no").alias("last_hour_no"),
        )
        .filter(F.size("hours") >= min_hours)
        .select(
            "city",
            "last_hour_no",
            F.aggregate("hours", initial_state, update_state).alias("state"),
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "city",
            "horizon",
            hour_start(target_hour_no).alias("target_hour"),
            (
                F.col("state.level") + F.get("state.terms", hour_of_day(target_hour_no))
            ).alias("forecast_temp_c"),
        )
    )


def backtest(hourly: DataFrame, horizons: Sequence[int] = (1, 3, 6, 12)) -> DataFrame:
    """Compute error metrics per city and horizon for three naive forecasts, using every past hour as an origin.

    'persistence' predicts the current temperature, 'yesterday' predicts the temperature 24 hours before the
    target hour, and 'yesterday_shifted' adjusts 'yesterday' by the change over the last 24 hours.
    """
    cases = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            value_at_hour_offset("temp_c", horizon).alias("actual"),
            value_at_hour_offset("temp_c", horizon - 24).alias("yesterday"),
        )
        for horizon in horizons
    ]
    forecasts = {
        "persistence": F.col("temp_c"),
        "yesterday": F.col("yesterday"),
        "yesterday_shifted": F.col("yesterday") + F.col("temp_c") - F.col("day_ago"),
    }
    scores = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("cases"),
            *error_metrics(forecast - F.col("actual")),
        )
        for method, forecast in forecasts.items()
    ]
    return (
        hourly.withColumns(
            {"day_ago": value_at_hour_offset("temp_c", -24), "cases": F.array(*cases)}
        )
        .select("city", "temp_c", "day_ago", F.inline("cases"))
        .dropna()
        .groupBy("city", "horizon")
        .agg(F.array(*scores).alias("scores"))
        .select("city", "horizon", F.inline("scores"))
    )
