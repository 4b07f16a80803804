"""Shared training helpers: cyclical hour features, the time-based train/holdout split and error reporting."""

from __future__ import annotations

import logging
import math
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import hour_number, hour_of_day
from skytally.storage import writes

log = logging.getLogger(__name__)


def build_cyclical_hour_features() -> dict[str, Column]:
    """Encode the hour of day as sine and cosine features with 24- and 12-hour periods."""
    angle = hour_of_day(F.col("hour_no")) * (2 * math.pi / 24)
    return {
        "sin_24h": F.sin(angle),
        "cos_24h": F.cos(angle),
        "sin_12h": F.sin(2 * angle),
        "cos_12h": F.cos(2 * angle),
    }


def is_training(cutoff: datetime, horizon: int) -> Column:
    """Return whether both the row's hour and its target hour are before the cutoff."""
    return F.col("hour_no") + horizon < hour_number(F.lit(cutoff))


def is_held_out(cutoff: datetime) -> Column:
    """Return whether the row's hour is at or after the cutoff."""
    return F.col("hour_no") >= hour_number(F.lit(cutoff))


def fit_pipeline(
    estimator: Estimator, feature_cols: list[str], examples: DataFrame
) -> PipelineModel:
    """Fit a pipeline that assembles `feature_cols` into a vector and passes it to the estimator."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    ).fit(examples)


def report_errors(
    predictions: DataFrame,
    metric: str,
    model_loss: Column,
    baseline_loss: Column,
    model_root: str,
) -> None:
    """Log the mean model and baseline losses and save them to the `report` table under `model_root`."""
    report = predictions.agg(
        F.lit(metric).alias("metric"),
        F.count(model_loss).alias("cases"),
        F.avg(model_loss).alias("model_error"),
        F.avg(baseline_loss).alias("baseline_error"),
    )
    log.info(
        "%s: %s",
        model_root,
        writes.create(report, f"{model_root}/report").first().asDict(),
    )
