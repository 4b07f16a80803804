"""Tests for the query plan properties that determine how jobs scale."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrame

from skytally.catalog import QUERIES
from skytally.operators.joins import LookupTable
from skytally.operators.sequences import collapse_runs, overlapping_slices, time_slices
from skytally.plans.analytics.summaries import build_hourly_table
from skytally.plans.collection.messages import route_responses
from skytally.plans.ingestion import normalize
from skytally.plans.maintenance.reconciliation import reconcile
from skytally.plans.monitoring.quality import check_quality
from skytally.schemas import OBSERVATION_SCHEMA, POLL_SCHEMA, RESPONSE_SCHEMA
from skytally.session import overridden
from skytally.sources.tables import read_table
from skytally.storage.lake import Lake, read_observations
from skytally.storage.tables import open_observation_table
from skytally.streaming.record_tables import open_archive_table
from skytally.streaming.runs import StreamRun
from tests.building import (
    time_at,
    data_files,
    make_df,
    write_landing_file,
    observation,
    collect_sorted_tuples,
)


def get_physical_plan(df: DataFrame) -> str:
    with overridden(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def test_polls_are_parsed_once_per_provider_without_shuffle(spark, tmp_path):
    observations_df = normalize.to_observations(
        read_table(spark, write_landing_file(tmp_path, [], POLL_SCHEMA), POLL_SCHEMA)
    )
    plan = get_physical_plan(observations_df.filter("temp_c > 0 AND city IS NOT NULL"))
    assert plan.count("from_json") == 2
    assert "PushedFilters: [EqualNullSafe(status,200)]" in plan
    assert "Exchange" not in plan


def test_messages_are_parsed_once_without_shuffle(spark, tmp_path):
    plan = get_physical_plan(
        route_responses(
            read_table(
                spark,
                write_landing_file(tmp_path, [], RESPONSE_SCHEMA),
                RESPONSE_SCHEMA,
            )
        )
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_analytics_query_prunes_columns_and_deduplicates_before_shuffle(
    spark, tiny_dir
):
    plan = get_physical_plan(QUERIES["rolling_weather_trends"](spark, tiny_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "source",
        "city",
        "obs_time_utc",
        "temp_c",
        "ingest_ts",
        "seq",
    ]
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_range_read_lists_only_matching_dates_and_prunes_hours(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(
        make_df(
            spark,
            [observation(hour, time_at(hour)) for hour in (1, 30)],
            OBSERVATION_SCHEMA,
        )
    )
    df = lake.read_range(time_at(1), time_at(2))
    assert len(df.inputFiles()) == 1
    assert re.search(r"PartitionFilters: \[[^]]*hour", get_physical_plan(df))


@pytest.mark.parametrize("job", ["hourly", "quality", "reconcile"])
def test_jobs_read_only_requested_date_partitions(spark, tmp_path, job):
    df = make_df(
        spark, [observation(n, time_at(n)) for n in (-1, 0, 23, 24)], OBSERVATION_SCHEMA
    )
    lake = Lake(spark, str(tmp_path))
    lake.append(df)
    open_observation_table(spark, f"{tmp_path}/table").upsert(df)
    for file in data_files(tmp_path):
        if "dt=2025-04-05" not in file:
            # Corrupt out-of-range files so the test fails if they are read.
            (tmp_path / file).write_text("not Parquet")

    job_args = (lake.path, f"{tmp_path}/out", time_at(0).date(), time_at(0).date())
    if job == "hourly":
        assert collect_sorted_tuples(
            build_hourly_table(spark, *job_args), "hour_start"
        ) == [(time_at(0),), (time_at(23),)]
    elif job == "quality":
        assert set(
            collect_sorted_tuples(check_quality(spark, *job_args), "valid_count")
        ) == {(2,)}
    else:
        assert collect_sorted_tuples(
            reconcile(spark, f"{tmp_path}/table", *job_args), "in_step"
        ) == [(2,)]


def test_date_filters_are_pushed_down_to_unpartitioned_scan(spark, tmp_path):
    input_path = write_landing_file(
        tmp_path,
        [observation(hour, time_at(hour)) for hour in (-1, 0, 23, 24)],
        OBSERVATION_SCHEMA,
    )
    df = read_observations(spark, input_path, time_at(0).date(), time_at(0).date())
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(obs_time_utc.*LessThanOrEqual\(obs_time_utc",
        get_physical_plan(df),
    )
    assert collect_sorted_tuples(df, "seq") == [(0,), (23,)]


def test_new_records_are_compared_within_partition_offset_range_without_coalesce(
    spark, tmp_path
):
    def make_records_df(*partition_offsets: tuple[int, int]) -> DataFrame:
        rows = [
            {
                "topic": "t",
                "partition_no": n,
                "log_offset": offset,
                "event_time": time_at(1),
            }
            for n, offset in partition_offsets
        ]
        return make_df(spark, rows, table.schema)

    table = open_archive_table(spark, str(tmp_path))
    table.add_new(
        make_records_df(
            *[(n, n * 10**9 + offset) for n in range(3) for offset in range(1000)]
        )
    )
    comparison = table.compare(
        make_records_df((0, 998), (0, 1000), (2, 2 * 10**9 + 1000))
    )
    assert collect_sorted_tuples(comparison.nearby, "partition_no", "log_offset") == [
        (0, 998),
        (0, 999),
    ]
    assert collect_sorted_tuples(comparison.unseen, "log_offset") == [
        (1000,),
        (2 * 10**9 + 1000,),
    ]
    assert "Coalesce" not in get_physical_plan(comparison.unseen)


def test_non_broadcast_lookup_uses_skew_join_in_streaming(spark, tmp_path):
    lookup = LookupTable(
        spark.range(30_000).selectExpr("id AS key", "-id AS entry"),
        ["key"],
        broadcast_limit=0,
    )
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 > 0, 0, id div 3) AS key", "hash(id) AS n"
    )
    skewed_df.write.parquet(f"{tmp_path}/in")
    plans = []

    def join_batch(batch_df: DataFrame, _: int) -> None:
        totals_df = lookup.attach(batch_df).groupBy("key").sum("n", "entry")
        totals_df.collect()
        plans.append(get_physical_plan(totals_df))

    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, skew_join_conf):
        stream_df = spark.readStream.schema("key long, n int").parquet(f"{tmp_path}/in")
        StreamRun(f"{tmp_path}/checkpoint", once=True).start(
            stream_df.writeStream.foreachBatch(join_batch)
        ).awaitTermination()
    assert "skew=true" in plans[0]


def test_higher_parallelism_splits_hot_key_into_more_slices(spark, monkeypatch):
    minutes_df = spark.range(24 * 60).selectExpr("timestamp_seconds(60 * id) AS time")

    def count_slices() -> int:
        sliced_df = overlapping_slices(
            minutes_df, "time", timedelta(days=1), reach=timedelta(minutes=1)
        )
        return sliced_df.filter("at_home").select("slice_no").distinct().count()

    assert count_slices() == 1
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4000)
    assert count_slices() == 250


def test_short_runs_are_filtered_before_aggregation(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS key", "timestamp_seconds(id) AS time", "least(id, 990) AS state"
    )
    runs_df = collapse_runs(
        time_slices(df, "time", timedelta(days=1)),
        ["key"],
        ["time"],
        ["state"],
        fewest_rows=4,
    )
    assert collect_sorted_tuples(runs_df, "key", "state", "length") == [
        (0, 990, 5),
        (1, 990, 5),
    ]
    plan_before_filter = re.split(r"Filter .*>= 4", get_physical_plan(runs_df))[-1]
    assert "Window" in plan_before_filter
    assert "Aggregate" not in plan_before_filter


@pytest.mark.parametrize(
    "name",
    [
        "request_table",
        "city_freshness",
        "poll_completeness",
        "match_upsert_keys",
        "observations_as_of",
        "pair_provider_readings",
        "stuck_readings",
        "hottest_cities_daily",
        "nearest_cities",
        "neighbour_check",
        "temperature_grid",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, tiny_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, tiny_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
