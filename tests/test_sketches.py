"""Compare sketch estimates with exact results, on the sample tables and on inputs that exceed sketch capacity."""

from __future__ import annotations

import pytest

from skytally.plans.analytics import queries, sketches
from skytally.sqlspec import build_sql
from tests.building import collect_records, collect_sorted_tuples
from tests.comparing import run_sql


def test_sample_lake_estimates_are_within_error_bounds(spark, data_dir):
    daily_groups = (
        run_sql(build_sql("readings"), data_dir)
        .to_pandas()
        .groupby(["source", "obs_date"])
    )

    counts = collect_records(
        queries.approx_distinct_readings(spark, data_dir).where("obs_date IS NOT NULL")
    )
    assert len(counts) == len(daily_groups)
    for row in counts:
        group = daily_groups.get_group((row["source"], row["obs_date"]))
        exact_counts = (group.city.nunique(), len(group))
        assert (row["approx_cities"], row["approx_readings"]) == pytest.approx(
            exact_counts, rel=0.03
        )

    quantiles = collect_records(queries.approx_temperature_quantiles(spark, data_dir))
    assert len(quantiles) == (daily_groups.valid_temp_c.count() > 0).sum()
    for row in quantiles:
        values = daily_groups.get_group(
            (row["source"], row["obs_date"])
        ).valid_temp_c.dropna()
        rank_tolerance = 0.002 * len(values) + 1
        assert row["readings"] == len(values)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert (
                (values < row[name]).sum() - rank_tolerance
                <= quantile * len(values)
                <= (values <= row[name]).sum() + rank_tolerance
            )


def test_quantiles_are_within_rank_error(spark):
    readings_df = spark.range(200_000).selectExpr(
        "'feed' AS source",
        "timestamp_seconds(0) AS obs_time_utc",
        "IF(id % 3 = 0, 25, 20 + 5 * randn(1)) AS temp_c",
    )
    values = readings_df.toArrow()["temp_c"].to_numpy()
    [daily_row] = collect_records(sketches.temperature_quantiles(readings_df))
    assert daily_row["readings"] == len(values)
    for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
        assert (
            (values < daily_row[name]).mean() - 0.002
            <= quantile
            <= (values <= daily_row[name]).mean() + 0.002
        )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lake_df = spark.range(172_800).selectExpr(
        "'feed' AS source",
        "CAST(id % 50000 AS string) AS city",
        "timestamp_seconds(id) AS obs_time_utc",
    )
    estimate_columns = ["obs_date", "approx_cities", "approx_readings"]
    total_row, *daily_rows = collect_sorted_tuples(
        sketches.distinct_counts(lake_df), *estimate_columns
    )
    assert total_row == (
        None,
        pytest.approx(50_000, rel=0.03),
        pytest.approx(172_800, rel=0.03),
    )
    assert [row[1:] for row in daily_rows] == [
        pytest.approx((50_000, 86_400), rel=0.03)
    ] * 2

    counts_with_duplicates_df = sketches.distinct_counts(
        lake_df.union(lake_df).repartition(7)
    )
    assert collect_sorted_tuples(counts_with_duplicates_df, *estimate_columns) == [
        total_row,
        *daily_rows,
    ]
    assert collect_sorted_tuples(counts_with_duplicates_df, "row_count") == [
        (172_800,),
        (172_800,),
        (345_600,),
    ]


def test_most_polled_cities_separates_heavy_hitters_from_long_tail(spark):
    city_expr = """CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 600 IN (1, 2, 4) THEN 'just heavy'
                   WHEN id % 600 IN (5, 7) THEN 'too light' ELSE CAST(id AS string) END AS city"""
    polls_df = spark.range(300_000).selectExpr("'feed' AS source", city_expr)
    assert collect_sorted_tuples(
        sketches.most_polled_cities(polls_df), "city", "approx_calls", "source_calls"
    ) == [
        ("a third", pytest.approx(100_000, abs=300), 300_000),
        ("just heavy", pytest.approx(1_500, abs=300), 300_000),
    ]
