"""Tests for the timestamp, name, measurement and distance column functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skytally.functions import geo, measures, names, times
from tests.building import evaluate, utc


def parse_expected_timestamps(cases: dict) -> dict:
    return {
        input_value: expected_text and utc(expected_text)
        for input_value, expected_text in cases.items()
    }


def test_local_times_are_parsed_in_default_timezone(spark):
    valid = {
        "2024-01-05 7:05": "2024-01-05 00:05",
        "2024-1-1 06:59": "2023-12-31 23:59",
    }
    invalid = [
        None,
        "",
        "2024-02-30 10:00",
        "2024-01-05 07:05:00",
        "2024-01-05 24:00",
        "2024-01-05T07:05",
    ]
    invalid += [
        " 2024-01-05 07:05",
        "2024-01-05 07:05\n",
        "0001-01-01 00:00",
        "0000-06-01 00:00",
    ]
    expected = parse_expected_timestamps(valid | dict.fromkeys(invalid))
    assert evaluate(spark, times.local_to_utc(F.col("value")), expected) == expected


def test_dst_gaps_and_overlaps_use_pre_transition_offset(spark):
    expected = parse_expected_timestamps(
        {"2024-03-10 02:30": "2024-03-10 07:30", "2024-11-03 01:30": "2024-11-03 05:30"}
    )
    assert (
        evaluate(
            spark, times.local_to_utc(F.col("value"), "America/New_York"), expected
        )
        == expected
    )


def test_unknown_timezone_raises_value_error(spark):
    with pytest.raises(ValueError, match="Asia/Bankok"):
        times.local_to_utc(F.col("value"), "Asia/Bankok")


def test_epoch_seconds_must_be_within_timestamp_range(spark):
    valid = {
        1704067200.0: "2024-01-01",
        0.0: "1970-01-01",
        -0.5: "1969-12-31 23:59:59.5",
    }
    expected = parse_expected_timestamps(
        valid | dict.fromkeys([None, 1704067200000.0, 9.3e18, -9.3e18, math.inf])
    )
    assert (
        evaluate(spark, times.epoch_to_utc(F.col("value")), expected, "double")
        == expected
    )


def test_parses_exported_timestamps_in_multiple_formats(spark):
    midnight_variants = [
        "2024-01-01",
        "2024-01-01 00:00",
        "2024-01-01T00:00Z",
        "2024-01-01T00:00:00",
        "2024-01-01T07:00+07:00",
    ]
    midnight_variants += ["2023-12-31 20:30:00.000-03:30"]
    invalid = [
        None,
        "",
        "junk",
        "2024-02-30",
        "2024-1-1",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
    ]
    invalid += [
        "2024-01-01T00",
        "2024-01-01Z",
        "2024-01-01T00:00:00.1234567",
        "0000-01-01T00:00:00",
    ]
    fractional_seconds = {"2024-01-01T00:00:00.12Z": "2024-01-01 00:00:00.120"}
    expected = parse_expected_timestamps(
        dict.fromkeys(midnight_variants, "2024-01-01")
        | fractional_seconds
        | dict.fromkeys(invalid)
    )
    assert evaluate(spark, times.exported_to_utc(F.col("value")), expected) == expected


def test_iso_timestamp_requires_time_component(spark):
    expected = parse_expected_timestamps(
        {"2025-04-05T07:15:02.123456": "2025-04-05 07:15:02.123456", "2025-04-05": None}
    )
    assert evaluate(spark, times.iso_to_utc(F.col("value")), expected) == expected


def test_timestamps_are_formatted_in_utc(spark):
    formatted_col = F.array(
        *[
            formatter("value")
            for formatter in (times.date_text, times.hour_text, times.iso_text)
        ]
    )
    expected = {
        utc("2025-03-09 02:05:09"): ["2025-03-09", "02", "2025-03-09T02:05:09.000000"],
        utc("1969-12-31 23:59:59.5"): [
            "1969-12-31",
            "23",
            "1969-12-31T23:59:59.500000",
        ],
    }
    assert evaluate(spark, formatted_col, expected, "timestamp") == expected


def test_only_iana_timezone_names_are_valid(spark):
    expected = {
        "Asia/Bangkok": True,
        "UTC": True,
        "Mars/Olympus": False,
        "+07:00": False,
        "asia/bangkok": False,
    }
    assert evaluate(spark, times.is_known_zone(F.col("value")), expected) == expected


def test_city_lists_keep_duplicates_and_inner_spaces(spark):
    expected = {
        " Alda, ,Bel  Mar\t,\nAlda,": ["Alda", "Bel  Mar", "Alda"],
        "": [],
        " ,\t": [],
    }
    assert evaluate(spark, names.split_comma_list(F.col("value")), expected) == expected


def test_snapshot_keys_keep_accents_and_replace_each_space_with_underscore(spark):
    expected = {
        "Đồ  Nẵm ": "weather_data/đồ__nẵm_.json",
        "Bel Mar City": "weather_data/bel_mar_city.json",
    }
    assert (
        evaluate(spark, names.snapshot_key(names.city_slug("value")), expected)
        == expected
    )


def test_query_values_are_percent_encoded(spark):
    expected = {"A b&c+ồ": "A%20b%26c%2B%E1%BB%93"}
    assert (
        evaluate(spark, names.encode_query_value(F.col("value")), expected) == expected
    )


def test_null_wind_speed_defaults_to_zero(spark):
    expected = {36.0: 10.0, 0.0: 0.0, None: 0.0, 0.1: 0.1 / 3.6}
    assert (
        evaluate(spark, measures.kph_to_ms(F.col("value")), expected, "double")
        == expected
    )


def test_range_bounds_are_inclusive(spark):
    actual = evaluate(
        spark,
        measures.null_if_out_of_range("temp_c", "value"),
        [-90.0, 60.0, 60.01, math.nan, None],
        "double",
    )
    assert [value for value in actual.values() if value is not None] == [-90.0, 60.0]


def test_heat_index_matches_published_table(spark):
    actual = evaluate(
        spark,
        measures.heat_index_c(F.col("value"), F.lit(70.0)),
        [20.0, 30.0],
        "double",
    )
    assert actual == {20.0: 20.0, 30.0: pytest.approx(35.0, abs=0.1)}


def test_distance_wraps_across_antimeridian(spark):
    distance_col = geo.distance_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), F.col("value"))
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert evaluate(spark, distance_col, [179.5, -179.5], "double") == pytest.approx(
        {179.5: 0, -179.5: km_per_degree}
    )
