"""Tests for trained models: accuracy on held-out days and absence of look-ahead leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from skytally.plans.analytics.readings import load_hourly, hour_timestamp
from skytally.plans.forecasting import climate, queries, rain, temperature
from skytally.plans.forecasting.queries import TRAINING_CUTOFF
from skytally.sources.tables import table_path
from skytally.streaming.queries import stream_forecast_scoring
from tests.building import (
    time_at,
    write_data_dir,
    make_df,
    make_message,
    observation,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_error(forecast: pd.Series, actual: pd.Series) -> float:
    assert np.isfinite(forecast).all()
    assert actual.count() >= 1000
    return (forecast - actual).abs().mean()


def test_temperature_model_beats_persistence_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    lake_path = table_path(data_dir, "observation_lake")
    model_dir = str(tmp_path)
    forecasts_df = temperature.train_temperature_model(
        spark, lake_path, model_dir, TRAINING_CUTOFF
    )
    pdf = to_pandas(forecasts_df)
    errors = mean_absolute_error(
        pdf.forecast_temp_c, pdf.actual_temp_c
    ), mean_absolute_error(pdf.temp_c, pdf.actual_temp_c)
    assert errors[0] <= 0.8 * errors[1]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{model_dir}/report"), "model_error", "baseline_error"
    ) == [pytest.approx(errors)]
    assert_same_rows(
        temperature.score_temperatures(spark, lake_path, model_dir, TRAINING_CUTOFF),
        forecasts_df,
    )


def test_rain_model_beats_base_rate_and_can_be_reloaded(spark, data_dir, tmp_path):
    lake_path = table_path(data_dir, "observation_lake")
    model_dir = str(tmp_path)
    forecasts_df = rain.train_rain_model(spark, lake_path, model_dir, TRAINING_CUTOFF)
    pdf = to_pandas(forecasts_df)
    assert pdf.rain_probability.between(0, 1).all()
    brier_score = ((pdf.rain_probability - pdf.wet_next.astype(float)) ** 2).mean()
    [(model_error, baseline_error)] = collect_sorted_tuples(
        spark.read.parquet(f"{model_dir}/report"), "model_error", "baseline_error"
    )
    assert brier_score == pytest.approx(model_error)
    assert model_error <= 0.7 * baseline_error
    assert_same_rows(
        rain.score_rain(spark, lake_path, model_dir, TRAINING_CUTOFF), forecasts_df
    )


def test_city_prediction_intervals_have_about_80_percent_coverage(spark, data_dir):
    origins_df = load_hourly(spark, data_dir).select(
        "city", hour_timestamp("origin_hour"), "temp_c"
    )
    pdf = to_pandas(
        queries.forecast_city_intervals(spark, data_dir).join(
            origins_df, ["city", "origin_hour"]
        )
    )
    assert pdf.forecast_temp_c.between(pdf.lower_temp_c, pdf.upper_temp_c).all()
    assert mean_absolute_error(
        pdf.forecast_temp_c, pdf.actual_temp_c
    ) <= 0.9 * mean_absolute_error(pdf.temp_c, pdf.actual_temp_c)
    non_null_pdf = pdf.dropna()
    assert (
        0.65
        <= non_null_pdf.actual_temp_c.between(
            non_null_pdf.lower_temp_c, non_null_pdf.upper_temp_c
        ).mean()
        <= 0.95
    )


def test_streaming_forecasts_beat_persistence(spark, data_dir):
    pdf = to_pandas(stream_forecast_scoring(spark, data_dir))
    hours = pdf.event_time.dt.floor("h")
    hourly_means = pdf.groupby(["city", hours]).temperature.mean()
    actual = hourly_means.reindex(
        zip(pdf.city, hours + timedelta(hours=3), strict=True)
    ).reset_index(drop=True)
    assert mean_absolute_error(
        pdf.forecast_temperature, actual
    ) <= 0.9 * mean_absolute_error(pdf.temperature, actual)


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_temperature_model,
        queries.forecast_rain_probability,
        queries.forecast_city_intervals,
    ],
)
def test_future_readings_do_not_leak_into_forecasts(spark, tiny_dir, tmp_path, query):
    end_time = TRAINING_CUTOFF + timedelta(hours=2)
    lake = pq.read_table(table_path(tiny_dir, "observation_lake"))
    pq.write_table(
        lake.filter(pc.field("obs_time_utc") < end_time),
        table_path(str(tmp_path), "observation_lake"),
    )

    full_df, truncated_df = (
        query(spark, str(input_dir)).drop("actual_temp_c", "wet_next")
        for input_dir in (tiny_dir, tmp_path)
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(full_df.where(full_df.origin_hour < end_time), truncated_df)


def test_models_fall_back_to_defaults_without_history(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        observation_lake=[observation(1)],
        topic_records=[make_message(1, time_at(1), city="New")],
    )
    assert collect_sorted_tuples(
        queries.forecast_temperature_model(spark, input_dir), "forecast_temp_c"
    ) == [(20.0,)]
    assert collect_sorted_tuples(
        queries.forecast_rain_probability(spark, input_dir), "rain_probability"
    ) == [(0.5,)]
    assert collect_sorted_tuples(
        stream_forecast_scoring(spark, input_dir), "forecast_temperature"
    ) == [(20.0,)]


def test_climate_clusters_are_compact_and_converged(spark, data_dir):
    pdf = to_pandas(queries.climate_clusters(spark, data_dir))
    features = pdf[list(climate.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster_no).mean()
    squared_distances = (
        (scaled.to_numpy()[:, np.newaxis] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.98
    assert (
        squared_distances[pdf.index, pdf.cluster_no].sum()
        <= 0.5 * (scaled.to_numpy() ** 2).sum()
    )


def test_skewed_input_with_four_distinct_climates_has_no_empty_clusters(spark):
    temperatures = [20.0] * 200 + [21.0, 25.0, 30.0]
    rows = [(f"city {i}", temp, 2.0, 50.0) for i, temp in enumerate(temperatures)]
    climates_df = make_df(
        spark,
        rows,
        "city string, mean_temp_c double, sd_temp_c double, mean_humidity double",
    )
    clusters_df = (
        climate.cluster_climates(climates_df)
        .select("cluster_no", "mean_temp_c")
        .distinct()
    )
    assert [cluster_no for cluster_no, _ in collect_sorted_tuples(clusters_df)] == [
        0,
        1,
        2,
        3,
    ]
