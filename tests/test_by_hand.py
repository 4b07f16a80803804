"""Check queries against hand-computed results on small synthetic inputs. Each case covers a boundary or a tie."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from skytally.catalog import QUERIES
from skytally.schemas import OPENWEATHERMAP as OWM
from skytally.schemas import WEATHERAPI
from tests.building import (
    ABSENT,
    time_at,
    write_data_dir,
    observation,
    payload,
    poll,
    make_record,
    make_response,
    collect_sorted_tuples,
)

TODAY = date(2025, 4, 5)
ONE_MICROSECOND = timedelta(microseconds=1)
PROVIDERS = [
    {"source": source, "url_prefix": "https://feed.invalid/"}
    for source in (OWM, WEATHERAPI)
]
PARTITION_PATH = "weather/source=openweathermap/dt=2025-04-05"


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a helper that runs a query on the given tables and returns sorted rows, with doubles rounded to six places."""

    def run_query(query: str, *columns: str, **tables) -> list[tuple]:
        rows = collect_sorted_tuples(
            QUERIES[query](spark, write_data_dir(tmp_path / query, **tables)), *columns
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def make_cycle(cycle_id: int, started_at, run_id: int = 1) -> dict:
    return {"cycle_id": cycle_id, "run_id": run_id, "started_at": started_at}


def make_hourly_readings(
    temps_by_hour: dict[float, float | None], **overrides
) -> list[dict]:
    """Build observations from a mapping of hours after midnight to temperatures."""
    return [
        observation(seq, time_at(hour), temp, **overrides)
        for seq, (hour, temp) in enumerate(temps_by_hour.items())
    ]


def test_merge_previews_compare_versions(ask):
    stored = [
        observation(5, ingest_ts=time_at(12, 5)),
        observation(1, ingest_ts=time_at(11)),
    ]
    polls = [
        poll(4, make_record(), ingest_ts=time_at(12, 5)),
        poll(5, make_record()),
        poll(6, make_record()),
        poll(6, make_record()),
    ]
    polls += [
        poll(7, make_record(observed=time_at(1), city=None)),
        poll(8, make_record(observed=time_at(1), city=None), cycle_id=2),
    ]
    tables = {
        "observation_store": stored,
        "provider_polls": polls,
        "poll_cycles": [make_cycle(n, time_at(n)) for n in (1, 2, 3)],
    }
    assert ask("match_upsert_keys", "seq", "stored_seq", "outcome", **tables) == [
        (4, 5, "older"),
        (5, 5, "same"),
        (6, 5, "newer"),
        (7, None, "new"),
        (8, None, "new"),
    ]
    assert ask("cycle_summary", **tables) == [
        (1, time_at(1), 1, 1, 5, 2),
        (2, time_at(2), 0, 1, 1, 1),
        (3, time_at(3), 0, 0, 0, 0),
    ]


def test_duplicate_key_audit_breaks_ties_by_highest_seq(ask):
    stored = [
        observation(seq, temp_c=temp, city=None)
        for seq, temp in ((1, None), (3, None), (2, 5.0))
    ]
    stored += [observation(4), observation(5, city="alda")]
    assert ask("duplicate_key_audit", observation_store=stored) == [
        (OWM, None, time_at(0), 3, 2, 3)
    ]


def test_object_paths_use_hour_partition_and_cycle_start(ask):
    end_of_hour_poll = poll(1, make_record(observed=time_at(1) - timedelta(seconds=1)))
    polls = [
        end_of_hour_poll,
        end_of_hour_poll,
        poll(2, make_record(observed=time_at(1))),
        poll(3, make_record(), cycle_id=9),
    ]
    tables = {
        "provider_polls": polls,
        "poll_cycles": [make_cycle(1, time_at(7, 15.05) - ONE_MICROSECOND)],
    }
    first_prefix, second_prefix = (
        f"{PARTITION_PATH}/hour={hour}/batch_20250405T071502" for hour in ("00", "01")
    )
    assert ask(
        "partition_manifest", "cycle_id", "hour", "row_count", "object_prefix", **tables
    ) == [
        (1, "00", 2, first_prefix),
        (1, "01", 1, second_prefix),
        (9, "00", 1, None),
    ]
    assert ask("lake_object_paths", **tables) == [
        (1, first_prefix),
        (1, first_prefix),
        (2, second_prefix),
        (3, None),
    ]


def test_city_names_with_same_slug_resolve_to_latest_payload(ask):
    tied = [
        make_response(n, payload(n), city=city, ingest_ts=time_at(1))
        for n, city in ((1, "Bél Mar"), (2, "BÉL_MAR"))
    ]
    responses = [
        *tied,
        tied[0],
        make_response(3, "{}", city="Bél Mar"),
        make_response(4, None, city="Bél  Mar", status=404),
    ]
    responses += [
        make_response(5, payload()),
        make_response(6, payload(weather=ABSENT)),
    ]
    assert ask(
        "latest_per_city", "city_slug", "response_id", api_responses=responses
    ) == [("alda", 6), ("bél_mar", 2)]
    assert ask("current_conditions", api_responses=responses) == [
        ("bél_mar", "BÉL_MAR", time_at(1), 2.0, 50.0, "clear")
    ]
    assert ask("city_object_keys", api_responses=responses) == [
        ("Alda", "weather_data/alda.json", 2, 1),
        ("BÉL_MAR", "weather_data/bél_mar.json", 1, 2),
        ("Bél  Mar", "weather_data/bél__mar.json", 1, 1),
        ("Bél Mar", "weather_data/bél_mar.json", 2, 2),
    ]


def test_poll_schedule_waits_for_remaining_interval(ask):
    runs = [
        {"run_id": n, "interval_sec": seconds}
        for n, seconds in ((1, 14_400), (2, 18_000), (3, 18_000))
    ]
    cycles = [
        make_cycle(1, time_at(15), run_id=2),
        make_cycle(2, time_at(16) + ONE_MICROSECOND, run_id=2),
        make_cycle(3, time_at(10), run_id=3),
    ]
    polls = [
        poll(1, None, ingest_ts=time_at(15, 0.025)),
        poll(2, None, cycle_id=3, ingest_ts=time_at(16)),
    ]
    one_second = timedelta(seconds=1)
    assert ask(
        "poll_schedule", collector_runs=runs, poll_cycles=cycles, provider_polls=polls
    ) == [
        (1, 1, time_at(16), 14_400),
        (1, 2, time_at(20), 14_400),
        (2, 1, time_at(20) + one_second / 2, 18_000),
        (3, 1, time_at(16) + one_second, 18_000),
        (3, 2, time_at(21) + one_second, 18_000),
    ]


def test_provider_availability_counts_each_call_in_one_status_class(ask):
    polls = [
        poll(seq, None, status=status)
        for seq, status in enumerate([200, 204, 404, 429, 500, 599, 600, None])
    ]
    assert ask(
        "provider_availability", provider_polls=[*polls, polls[0], poll(60, None)]
    ) == [
        (OWM, time_at(12), 8, 1, 1, 1, 1, 2, 2, 0.125),
        (OWM, time_at(13), 1, 1, 0, 0, 0, 0, 0, 1.0),
    ]


def test_extra_calls_do_not_offset_missing_calls(ask):
    tables = {
        "providers": PROVIDERS,
        "collector_runs": [{"run_id": 1, "city_list": "Alda, Alda,,\tBel"}],
    }
    cycles = [
        make_cycle(1, time_at(0)),
        make_cycle(2, time_at(0, 5) - ONE_MICROSECOND),
        make_cycle(3, time_at(1), run_id=9),
    ]
    polls = [
        poll(1, None),
        poll(1, None),
        poll(2, None, city="Bel"),
        poll(3, None, city="Bel"),
    ]
    assert ask(
        "poll_completeness", poll_cycles=cycles, provider_polls=polls, **tables
    ) == [
        (1, 1, 6, 3, 4, None),
        (2, 1, 6, 0, 6, -1),
    ]


def test_ingest_lag_uses_first_arrival(ask):
    ingest_times = [
        time_at(1, -0.5),
        time_at(1),
        time_at(2),
        time_at(2) + ONE_MICROSECOND,
    ]
    lake = [
        observation(seq, time_at(1), city=str(seq), ingest_ts=ts)
        for seq, ts in enumerate(ingest_times)
    ]
    lake.append(observation(9, time_at(1), city="0", ingest_ts=time_at(30)))
    assert ask("ingest_lag_profile", observation_lake=lake) == [
        (OWM, TODAY, 4, 1, 1, 0.0, 3600.000001, 3600.000001)
    ]


def test_coverage_gap_must_exceed_two_hours(ask):
    lake = [
        observation(seq, ts)
        for seq, ts in enumerate(
            [time_at(0), time_at(2), time_at(4) + ONE_MICROSECOND, time_at(25, 59)]
        )
    ]
    assert ask(
        "coverage_gaps", "gap_start", "gap_end", "empty_hours", observation_lake=lake
    ) == [
        (time_at(2), time_at(4) + ONE_MICROSECOND, 1),
        (time_at(4) + ONE_MICROSECOND, time_at(25, 59), 20),
    ]


def test_freshness_threshold_is_120_whole_minutes(ask):
    lake = [
        observation(1, time_at(0, -121) + ONE_MICROSECOND, ingest_ts=time_at(0)),
        observation(2, time_at(0, -121), source=WEATHERAPI),
    ]
    lake.append(
        observation(3, time_at(-1), city="Bel", ingest_ts=time_at(0) + ONE_MICROSECOND)
    )
    cities = [{"city": "Alda"}, {"city": "Bel"}]
    assert ask(
        "city_freshness", observation_lake=lake, providers=PROVIDERS, cities=cities
    ) == [
        ("Alda", OWM, time_at(0, -121) + ONE_MICROSECOND, 120, "fresh"),
        ("Alda", WEATHERAPI, time_at(0, -121), 121, "stale"),
        ("Bel", OWM, None, None, "never"),
        ("Bel", WEATHERAPI, None, None, "never"),
    ]


def test_poll_yield_counts_duplicate_readings_as_repeats(ask):
    lake = [
        observation(1),
        observation(1),
        observation(2, ingest_ts=time_at(3)),
        observation(3, time_at(0, 30)),
    ]
    lake += [observation(4, time_at(1)), observation(5, city="Bel")]
    assert ask("poll_yield", observation_lake=lake) == [
        (OWM, "Alda", 4, 3, 0.25, 30.0),
        (OWM, "Bel", 1, 1, 0.0, None),
    ]


def test_regional_rollup_weights_cities_equally(ask):
    lake = (
        make_hourly_readings({0: 60.0, 1: 30.0, 2: 30.0, 3: 60.1})
        + make_hourly_readings({0: 10.0}, city="Bel")
        + make_hourly_readings({0: -5.0}, city="Cor")
    )
    cities = [
        {"city": "Alda", "country": "XT", "province": "North"},
        {"city": "Bel", "country": "XT"},
    ]
    assert ask("regional_rollup", observation_lake=lake, cities=cities) == [
        (TODAY, "all", None, None, 3, 15.0, -5.0, 60.0),
        (TODAY, "country", None, None, 1, -5.0, -5.0, -5.0),
        (TODAY, "country", "XT", None, 2, 25.0, 10.0, 60.0),
        (TODAY, "province", None, None, 1, -5.0, -5.0, -5.0),
        (TODAY, "province", "XT", None, 1, 10.0, 10.0, 10.0),
        (TODAY, "province", "XT", "North", 1, 40.0, 30.0, 60.0),
    ]


def test_rolling_trends_use_time_based_windows(ask):
    assert ask(
        "rolling_weather_trends",
        observation_lake=make_hourly_readings({0: 10.0, 3: 16.0, 23: 13.0, 24: 22.0}),
    ) == [
        ("Alda", time_at(0), 10.0, 1, 10.0, 10.0, 10.0, None, None),
        ("Alda", time_at(3), 16.0, 2, 13.0, 10.0, 16.0, 6.0, None),
        ("Alda", time_at(23), 13.0, 3, 13.0, 10.0, 16.0, None, None),
        ("Alda", time_at(24), 22.0, 3, 17.0, 13.0, 22.0, None, 12.0),
    ]


def test_anomaly_z_score_requires_three_days_and_nonzero_variance(ask):
    lake = make_hourly_readings(
        {0: 10.0, 24: 12.0, 48: 14.0, 1: 5.0, 25: 7.0, 2: 9.0, 26: 9.0, 50: 9.0}
    )
    columns = ("temp_c", "baseline_days", "normal_temp_c", "z_score")
    assert ask("temperature_anomalies", *columns, observation_lake=lake) == [
        (5.0, 2, 6.0, None),
        (7.0, 2, 6.0, None),
        *[(9.0, 3, 9.0, None)] * 3,
        (10.0, 3, 12.0, -1.0),
        (12.0, 3, 12.0, 0.0),
        (14.0, 3, 12.0, 1.0),
    ]


def test_transitions_use_last_condition_of_consecutive_hours(ask):
    conditions = {
        0: "mist",
        0.5: " Rain ",
        0.9: "",
        1: "rain",
        2: "clear",
        4: "rain",
        5: "clear",
    }
    lake = [
        observation(seq, time_at(hour), condition=text)
        for seq, (hour, text) in enumerate(conditions.items())
    ]
    assert ask("condition_transitions", observation_lake=lake) == [
        (OWM, "rain", "clear", 2, 0.666667),
        (OWM, "rain", "rain", 1, 0.333333),
    ]


def test_hottest_cities_include_ties_at_rank_ten(ask):
    temperatures = [
        61.0,
        60.0,
        39.0,
        39.0,
        37.0,
        36.0,
        35.0,
        34.0,
        33.0,
        32.0,
        31.0,
        31.0,
        30.0,
    ]
    lake = [
        observation(seq, temp_c=temp, city=str(seq))
        for seq, temp in enumerate(temperatures)
    ]
    ranks = [1, 2, 2, 4, 5, 6, 7, 8, 9, 10, 10]
    actual = ask(
        "hottest_cities_daily", "heat_rank", "max_temp_c", observation_lake=lake
    )
    assert actual == list(zip(ranks, temperatures[1:-1], strict=True))


def test_provider_correlation_requires_three_paired_hours(ask):
    lake = make_hourly_readings(
        {0: 10.0, 1: 11.0, 2: 12.0, 3: 50.0}
    ) + make_hourly_readings({0: 11.0, 1: 13.0, 2: 12.0}, source=WEATHERAPI)
    lake += make_hourly_readings({0: 10.0, 1: 12.0}, city="Bel") + make_hourly_readings(
        {0: 12.0, 1: 10.0}, city="Bel", source=WEATHERAPI
    )
    assert ask("provider_agreement", observation_lake=lake) == [
        ("Alda", 3, 1.0, 1.0, 1.290994, 0.5),
        ("Bel", 2, 0.0, 2.0, 2.0, None),
    ]


def test_heat_stress_counts_each_hour_once_per_level_reached(ask):
    # At 50% humidity, the heat index for these temperatures is about 20, 28, 34 and 55 degrees.
    lake = make_hourly_readings(
        {0: 20.0, 1: 28.0, 2: 32.0, 2.5: 32.0, 23.99: 40.0, 24: 28.0}
    ) + make_hourly_readings({5: 50.0}, humidity=101.0)
    columns = (
        "obs_date",
        "max_temp_c",
        "caution_hours",
        "extreme_caution_hours",
        "danger_hours",
    )
    assert ask("heat_stress_days", *columns, observation_lake=lake) == [
        (TODAY, 40.0, 3, 2, 1),
        (TODAY + timedelta(days=1), 28.0, 1, 0, 0),
    ]


def test_grid_interpolation_uses_minimum_distance_of_one_km(ask):
    # A quarter of a degree is 27.7987 km, so the farther city has a weight of 1 / 772.77.
    cities = [
        {"city": "Alda", "lat": 0.0, "lon": 180.0},
        {"city": "Bel", "lat": 0.0, "lon": 179.75},
    ]
    lake = make_hourly_readings({0: 10.0}) + make_hourly_readings({0: 20.0}, city="Bel")
    assert [
        row[1:] for row in ask("temperature_grid", observation_lake=lake, cities=cities)
    ] == [
        (-1, -720, 1, 10.0),
        (-1, 719, 1, 20.0),
        (0, -720, 2, 10.012924),
        (0, -719, 1, 10.0),
        (0, 718, 1, 20.0),
        (0, 719, 2, 19.987076),
        (1, -720, 1, 10.0),
        (1, 719, 1, 20.0),
    ]


def test_linear_trend_requires_three_points_in_six_hour_window(ask):
    lake = make_hourly_readings({0: 10.0, 1: 12.0, 5: 20.0, 7: 0.0})
    assert ask("forecast_linear_trend", observation_lake=lake) == [
        ("Alda", time_at(5), 3, 2.0, 22.0, 26.0)
    ]


def test_smoothing_requires_48_hours_and_updates_level_and_seasonality(ask):
    constant_temps = dict.fromkeys(range(47), 10.0)
    lake = make_hourly_readings(constant_temps | {47: 20.0}) + make_hourly_readings(
        constant_temps, city="Bel"
    )
    expected = [
        ("Alda", horizon, time_at(47 + horizon), 14.0 if horizon == 24 else 11.0)
        for horizon in range(1, 25)
    ]
    assert ask("forecast_seasonal_smoothing", observation_lake=lake) == expected


def test_backtest_case_requires_all_four_hourly_readings(ask):
    lake = make_hourly_readings(
        {0: 10.0, 1: 12.0, 2: 11.0, 24: 13.0, 25: 16.0, 26: 12.0, 27: 50.0}
    )
    assert ask("forecast_backtest", observation_lake=lake) == [
        ("Alda", 1, "persistence", 2, 0.5, 3.5, 3.535534),
        ("Alda", 1, "yesterday", 2, -2.5, 2.5, 2.915476),
        ("Alda", 1, "yesterday_shifted", 2, 1.0, 2.0, 2.236068),
    ]
