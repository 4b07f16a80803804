"""Test weather analytics edge cases against hand-computed results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from skytally.plans.analytics import heat, providers, series, summaries
from skytally.plans.analytics.readings import load_hourly, hour_timestamp
from skytally.plans.spatial.neighbours import estimate_missing_hours
from skytally.schemas import CITY_SCHEMA, OBSERVATION_SCHEMA, WEATHERAPI
from skytally.sources.tables import load
from tests.building import time_at, make_df, observation, collect_sorted_tuples

HOURLY_SCHEMA = "city string, hour_no long, temp_c double"


def test_most_frequent_condition_across_sources_ignores_case_and_whitespace(spark):
    conditions = [
        ("a", " Rain"),
        ("b", "rain "),
        ("a", "mist"),
        ("c", "Mist"),
        ("c", "fog"),
        *[("a", " ")] * 3,
    ]
    rows = [
        observation(seq, time_at(0, seq), source=source, condition=condition)
        for seq, (source, condition) in enumerate(conditions)
    ]
    hourly_df = summaries.aggregate_hourly_weather(
        make_df(
            spark,
            [*rows, observation(9, time_at(1), 293.0, condition=None)],
            OBSERVATION_SCHEMA,
        )
    )
    expected = [(1, 1, None, None), (8, 3, 20, "mist")]
    assert (
        collect_sorted_tuples(
            hourly_df, "readings", "sources", "mean_temp_c", "condition"
        )
        == expected
    )


def test_local_day_boundary_handles_half_hour_utc_offset(spark):
    cities_df = make_df(
        spark,
        [
            {"city": "Alda", "tz_name": "Asia/Kolkata"},
            {"city": "Bel", "tz_name": "Nowhere"},
        ],
        CITY_SCHEMA,
    )
    rows = [
        observation(1, time_at(18, minute), city=city)
        for city in ("Alda", "Bel")
        for minute in (29, 30)
    ]
    daily_df = summaries.aggregate_local_daily_weather(
        make_df(spark, rows, OBSERVATION_SCHEMA), cities_df
    )
    assert collect_sorted_tuples(
        daily_df, "city", "local_date", "max_temp_time", "hours_covered"
    ) == [
        ("Alda", date(2025, 4, 5), time_at(18, 29), 1),
        ("Alda", date(2025, 4, 6), time_at(18, 30), 1),
        ("Bel", date(2025, 4, 6), time_at(18, 29), 1),
    ]


def test_interpolates_only_gaps_up_to_six_hours(spark):
    filled_df = series.fill_short_gaps(
        make_df(
            spark,
            [("Alda", 0, 0.0), ("Alda", 7, 7.0), ("Alda", 15, 15.0)],
            HOURLY_SCHEMA,
        )
    )
    assert collect_sorted_tuples(filled_df, "temp_c", "interpolated") == [
        (hour, 0 < hour < 7) for hour in [*range(8), 15]
    ]


def test_nearest_match_breaks_ties_by_earlier_reading(spark):
    candidates = [observation(1, time_at(0, minute)) for minute in (-10, 10)]
    weatherapi_rows = [
        observation(2, time_at(0, minute), source=WEATHERAPI)
        for minute in (0, 10, 40, 41)
    ]
    pairs_df = providers.pair_nearest(
        make_df(spark, candidates + weatherapi_rows, OBSERVATION_SCHEMA)
    )
    match_times = [
        match_time
        for _, match_time in collect_sorted_tuples(
            pairs_df, "obs_time_utc", "match_time"
        )
    ]
    assert match_times == [time_at(0, -10), time_at(0, 10), time_at(0, 10), None]


def test_blended_temperature_is_stable_when_provider_is_missing(spark):
    warm_readings = [
        observation(1, time_at(hour), 22.0, source=WEATHERAPI) for hour in (0, 1)
    ]
    cool_readings = [observation(2, time_at(hour), 20.0) for hour in (1, 2)]
    blended_df = providers.blend_temperatures(
        make_df(spark, warm_readings + cool_readings, OBSERVATION_SCHEMA)
    )
    assert collect_sorted_tuples(blended_df.drop("city")) == [
        (time_at(0), 21.0, 1),
        (time_at(1), 21.0, 2),
        (time_at(2), 21.0, 1),
    ]


def test_missing_daily_maximum_ends_heat_spell(spark):
    max_temp_by_day = {1: 35.0, 2: 36.0, 3: 36.0, 5: 40.0, 6: 34.9}
    rows = [("Alda", date(2025, 4, day), temp) for day, temp in max_temp_by_day.items()]
    spells_df = heat.find_heat_spells(
        make_df(spark, rows, "city string, obs_date date, max_temp_c double")
    )
    assert collect_sorted_tuples(spells_df, "hot_days", "peak_temp_c", "peak_date") == [
        (3, 36.0, date(2025, 4, 2))
    ]


def test_neighbour_imputation_outperforms_mean_baseline(spark, data_dir):
    hourly_df = load_hourly(spark, data_dir)
    is_held_out = F.pmod(F.hash("city", "hour_no"), F.lit(10)) == 0
    estimates_df = estimate_missing_hours(
        hourly_df.filter(~is_held_out), load(spark, data_dir, "cities")
    )
    held_out_df = hourly_df.filter(is_held_out).select(
        "city", hour_timestamp(), F.col("temp_c").alias("actual")
    )
    city_means_df = hourly_df.groupBy("city").agg(F.avg("temp_c").alias("mean"))
    evaluation_df = estimates_df.join(held_out_df, ["city", "hour_start"]).join(
        city_means_df, "city"
    )
    n_samples, mae, baseline_mae = evaluation_df.selectExpr(
        "count(*)", "avg(abs(temp_c - actual))", "avg(abs(mean - actual))"
    ).first()
    assert n_samples > 100
    assert mae < baseline_mae / 2
