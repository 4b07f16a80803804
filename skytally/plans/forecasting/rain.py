"""Logistic regression model for each city's next-hour rain probability."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.measures import mentions_rain, null_if_out_of_range
from skytally.functions.times import hour_number
from skytally.plans.analytics.readings import (
    city_hour_window,
    latest_city_readings,
    value_at_hour_offset,
    hour_timestamp,
)
from skytally.plans.forecasting.training import (
    build_cyclical_hour_features,
    fit_pipeline,
    is_held_out,
    is_training,
    report_errors,
)
from skytally.session import materialize
from skytally.storage.lake import read_observations

_NON_FEATURE_COLUMNS = ("city", "hour_no", "wet_now", "wet_next")


def build_examples(readings: DataFrame) -> DataFrame:
    """Build features and current- and next-hour rain flags for each city and hour with readings."""
    is_rainy = mentions_rain("condition")
    hourly = readings.groupBy("city", hour_number("obs_time_utc").alias("hour_no")).agg(
        F.max(is_rainy).alias("wet_now"),
        F.avg(is_rainy.cast("double")).alias("wet_share"),
        (F.max(F.when(is_rainy, F.col("obs_time_utc"))) == F.max("obs_time_utc")).alias(
            "ended_wet"
        ),
        F.avg(null_if_out_of_range("humidity")).alias("humidity"),
        F.avg(null_if_out_of_range("pressure_hpa")).alias("pressure_hpa"),
    )
    trailing_24h = city_hour_window().rangeBetween(-23, 0)
    features = {
        "wet": F.col("wet_now"),
        "wet_share": F.col("wet_share"),
        "ended_wet": F.col("ended_wet"),
        "wet_share_hour_before": value_at_hour_offset("wet_share", -1),
        "wet_share_of_last_day": F.avg("wet_share").over(trailing_24h),
        **build_cyclical_hour_features(),
    }
    for measure in ("humidity", "pressure_hpa"):
        features[f"{measure}_change"] = F.col(measure) - value_at_hour_offset(
            measure, -1
        )
        features[f"{measure}_anomaly"] = F.col(measure) - F.avg(measure).over(
            trailing_24h
        )
    return hourly.withColumn("wet_next", value_at_hour_offset("wet_now", 1)).select(
        *_NON_FEATURE_COLUMNS,
        *[
            F.coalesce(value.cast("double"), F.lit(0.0)).alias(name)
            for name, value in features.items()
        ],
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit the model. One synthetic row per class acts as a prior, so the fit is defined even with no rain."""
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    labeled = examples.filter(F.col("wet_next").isNotNull()).selectExpr(
        "double(wet_next) AS label", *feature_cols
    )
    prior = examples.sparkSession.range(2).select(
        F.col("id").cast("double"), *[F.lit(0.0) for _ in feature_cols]
    )
    regression = LogisticRegression(regParam=0.0001, maxIter=50, tol=1e-4)
    return fit_pipeline(regression, feature_cols, labeled.union(prior))


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's next-hour rain probability, with the actual outcome where known."""
    probability = vector_to_array(F.col("probability"))[1].alias("rain_probability")
    return model.transform(examples).select(
        "city", hour_timestamp("origin_hour"), "wet_now", "wet_next", probability
    )


def _read_examples(
    spark: SparkSession, observations_path: str, first_date: date | None = None
) -> DataFrame:
    return build_examples(
        latest_city_readings(read_observations(spark, observations_path, first_date))
    )


def train_rain_model(
    spark: SparkSession, observations_path: str, model_root: str, cutoff: datetime
) -> DataFrame:
    """Train on the hours before the cutoff, save the model and its error report, and return holdout predictions."""
    examples = materialize(_read_examples(spark, observations_path))
    model = fit(examples.filter(is_training(cutoff, horizon=1)))
    model.save(f"{model_root}/model")

    forecasts = predict(model, examples.filter(is_held_out(cutoff)))
    base_rate = examples.filter(~is_held_out(cutoff)).agg(F.avg("wet")).first()[0]
    label = F.col("wet_next").cast("double")
    model_error, baseline_error = (
        (prob - label) ** 2 for prob in (F.col("rain_probability"), F.lit(base_rate))
    )
    report_errors(
        forecasts, "mean squared error", model_error, baseline_error, model_root
    )
    return forecasts


def score_rain(
    spark: SparkSession, observations_path: str, model_root: str, since: datetime
) -> DataFrame:
    """Use a saved model to predict next-hour rain probability for each city and hour from `since` onward.

    Reads only the dates needed to compute the features, including their lookback window.
    """
    lookback_start = since.astimezone(UTC).date() - timedelta(days=1)
    examples = _read_examples(spark, observations_path, lookback_start).filter(
        is_held_out(since)
    )
    return predict(PipelineModel.load(f"{model_root}/model"), examples)
