"""Global linear regression model that forecasts temperature three hours ahead for all cities.

The target is the change from the current temperature. City-specific behavior is captured by features,
such as the city's average change at this hour of day, so the model also applies to unseen cities.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.times import hour_of_day
from skytally.plans.analytics.readings import (
    city_hour_window,
    latest_city_readings,
    hourly_temperatures,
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

HORIZON = 3

_HISTORY_DAYS = 14
_NON_FEATURE_COLUMNS = ("city", "hour_no", "temp_c", "actual_temp_c", "change")


def build_examples(hourly: DataFrame) -> DataFrame:
    """Build features and the `change` label for each city and hour. Features use no data after that hour."""
    temp = F.col("temp_c")
    same_hour_window = Window.partitionBy(
        "city", hour_of_day(F.col("hour_no"))
    ).orderBy("hour_no")
    history_window = same_hour_window.rangeBetween(-24 * _HISTORY_DAYS, -24)
    is_cold_start = F.col("usual_change").isNull().cast("double")
    features = {
        "usual_change": F.col("usual_change"),
        "anomaly": F.col("anomaly"),
        "anomaly_hour_before": value_at_hour_offset("anomaly", -1),
        "anomaly_of_last_day": F.avg("anomaly").over(
            city_hour_window().rangeBetween(-23, 0)
        ),
        "last_change": temp - value_at_hour_offset("temp_c", -1),
        **build_cyclical_hour_features(),
        **{
            f"newcomer_{name}": feature * is_cold_start
            for name, feature in build_cyclical_hour_features().items()
        },
    }
    return (
        hourly.withColumn("actual_temp_c", value_at_hour_offset("temp_c", HORIZON))
        .withColumn("change", F.col("actual_temp_c") - temp)
        .withColumn("usual_change", F.avg("change").over(history_window))
        .withColumn("anomaly", temp - F.avg(temp).over(history_window))
        .select(
            *_NON_FEATURE_COLUMNS,
            *[
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in features.items()
            ],
        )
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit the model in one pass. With no labeled examples, it predicts zero change."""
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    labeled = examples.filter(F.col("change").isNotNull()).select(
        "change", *feature_cols
    )
    zero_row = examples.sparkSession.range(1).select(
        *[F.lit(0.0).alias(name) for name in labeled.columns]
    )
    regression = LinearRegression(labelCol="change", solver="normal", regParam=0.001)
    return fit_pipeline(regression, feature_cols, labeled.union(zero_row))


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's temperature forecast, with the actual temperature where known."""
    forecast = (F.col("temp_c") + F.col("prediction")).alias("forecast_temp_c")
    return model.transform(examples).select(
        "city", hour_timestamp("origin_hour"), "temp_c", "actual_temp_c", forecast
    )


def _read_examples(
    spark: SparkSession, observations_path: str, first_date: date | None = None
) -> DataFrame:
    return build_examples(
        hourly_temperatures(
            latest_city_readings(
                read_observations(spark, observations_path, first_date)
            )
        )
    )


def train_temperature_model(
    spark: SparkSession, observations_path: str, model_root: str, cutoff: datetime
) -> DataFrame:
    """Train on the hours before the cutoff, save the model and its error report, and return holdout forecasts."""
    examples = materialize(_read_examples(spark, observations_path))
    model = fit(examples.filter(is_training(cutoff, HORIZON)))
    model.save(f"{model_root}/model")

    forecasts = predict(model, examples.filter(is_held_out(cutoff)))
    actual = F.col("actual_temp_c")
    model_error = F.abs(F.col("forecast_temp_c") - actual)
    persistence_error = F.abs(F.col("temp_c") - actual)
    report_errors(
        forecasts, "mean absolute error", model_error, persistence_error, model_root
    )
    return forecasts


def score_temperatures(
    spark: SparkSession, observations_path: str, model_root: str, since: datetime
) -> DataFrame:
    """Use a saved model to forecast three hours ahead for each city and hour from `since` onward.

    Reads only the dates needed to compute the features, including their lookback window.
    """
    lookback_start = since.astimezone(UTC).date() - timedelta(days=_HISTORY_DAYS + 1)
    examples = _read_examples(spark, observations_path, lookback_start).filter(
        is_held_out(since)
    )
    return predict(PipelineModel.load(f"{model_root}/model"), examples)
