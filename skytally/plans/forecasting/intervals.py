"""Per-city ridge regression that forecasts the next hour's temperature with a prediction interval."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skytally.plans.analytics.readings import (
    city_hour_window,
    value_at_hour_offset,
    hour_timestamp,
)
from skytally.plans.forecasting.training import (
    build_cyclical_hour_features,
    is_held_out,
    is_training,
)
from skytally.schemas import DOUBLE
from skytally.session import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

_FEATURE_COLUMNS = (
    "constant",
    "above_last_day",
    "last_change",
    "sin_24h",
    "cos_24h",
    "sin_12h",
    "cos_12h",
)
_RIDGE_PENALTY = 1.0


def forecast_with_intervals(
    hourly: DataFrame, cutoff: datetime, coverage: float = 0.8, min_hours: int = 48
) -> DataFrame:
    """Return next-hour forecasts and intervals from `cutoff` on, for cities with at least `min_hours` of prior data.

    Each city's model and prediction interval are fitted only on its own history before the cutoff. The
    interval spans the central `coverage` fraction of the training residuals.
    """
    examples = materialize(_build_examples(hourly, cutoff))
    predicted_change = sum(
        F.col(name) * F.col("weights")[i] for i, name in enumerate(_FEATURE_COLUMNS)
    )
    weights = materialize(_fit(examples, cutoff, min_hours))
    fitted = examples.join(weights, "city").withColumn(
        "fitted_change", predicted_change
    )

    residual = F.col("known_change") - F.col("fitted_change")
    quantiles = F.percentile_approx(residual, [(1 - coverage) / 2, (1 + coverage) / 2])
    margins = fitted.groupBy("city").agg(
        F.least(F.get(quantiles, 0), F.lit(0.0)).alias("below"),
        F.greatest(F.get(quantiles, 1), F.lit(0.0)).alias("above"),
    )
    forecast = F.col("temp_c") + F.col("fitted_change")
    return (
        fitted.where(is_held_out(cutoff))
        .join(margins, "city")
        .select(
            "city",
            hour_timestamp("origin_hour"),
            "actual_temp_c",
            (forecast + F.col("below")).alias("lower_temp_c"),
            forecast.alias("forecast_temp_c"),
            (forecast + F.col("above")).alias("upper_temp_c"),
        )
    )


def _build_examples(hourly: DataFrame, cutoff: datetime) -> DataFrame:
    temp = F.col("temp_c")
    examples = hourly.withColumns(
        {
            "actual_temp_c": value_at_hour_offset("temp_c", 1),
            "constant": F.lit(1.0),
            "above_last_day": temp
            - F.avg(temp).over(city_hour_window().rangeBetween(-23, 0)),
            "last_change": F.coalesce(
                temp - value_at_hour_offset("temp_c", -1), F.lit(0.0)
            ),
            **build_cyclical_hour_features(),
        }
    )
    return examples.withColumn(
        "known_change",
        F.when(is_training(cutoff, horizon=1), F.col("actual_temp_c") - temp),
    )


def _fit(examples: DataFrame, cutoff: datetime, min_hours: int) -> DataFrame:
    """Fit each city's weights. Spark aggregates the normal equations, so the solver needs only one small row per city."""
    has_label = F.col("known_change").isNotNull()

    def sum_of_products(left_col: str, right_col: str) -> Column:
        return F.sum(
            F.when(has_label, F.col(left_col) * F.col(right_col)).otherwise(0.0)
        )

    normal_equations = (
        examples.where(~is_held_out(cutoff))
        .groupBy("city")
        .agg(
            F.count("*").alias("hours"),
            F.array(
                *[
                    sum_of_products(*pair)
                    for pair in combinations_with_replacement(_FEATURE_COLUMNS, 2)
                ]
            ).alias("left"),
            F.array(
                *[sum_of_products(name, "known_change") for name in _FEATURE_COLUMNS]
            ).alias("right"),
        )
    )
    return normal_equations.where(F.col("hours") >= min_hours).select(
        "city", _solve("left", "right").alias("weights")
    )


@F.pandas_udf(ArrayType(DOUBLE))
def _solve(upper_triangles: pd.Series, right_sides: pd.Series) -> pd.Series:
    num_features = len(_FEATURE_COLUMNS)
    row_idx, col_idx = np.triu_indices(num_features)
    gram_matrices = np.zeros((len(upper_triangles), num_features, num_features))
    gram_matrices[:, row_idx, col_idx] = gram_matrices[:, col_idx, row_idx] = np.stack(
        upper_triangles
    )
    weights = np.linalg.solve(
        gram_matrices + _RIDGE_PENALTY * np.eye(num_features),
        np.stack(right_sides)[..., np.newaxis],
    )
    return pd.Series(list(weights[..., 0]))
