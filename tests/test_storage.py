"""Tests for the data lake and keyed table: partition layout, idempotency and failure recovery."""

from __future__ import annotations

import shutil
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from skytally.functions.names import to_path_segment
from skytally.schemas import OBSERVATION_SCHEMA, WEATHERAPI
from skytally.session import overridden
from skytally.storage import tables, writes
from skytally.storage.files import Folder
from skytally.storage.lake import Lake, read_observations
from skytally.storage.tables import open_observation_table
from tests.building import (
    time_at,
    data_files,
    evaluate,
    make_df,
    write_landing_file,
    observation,
    collect_sorted_tuples,
)
from tests.failing import stopped_at


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, rows, OBSERVATION_SCHEMA)


def test_lake_is_partitioned_by_source_date_and_hour(spark, batch, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.append(
        batch(
            observation(1, time_at(7)),
            observation(1, time_at(7)),
            observation(2, time_at(-1), source=WEATHERAPI),
        )
    )
    initial_files = data_files(tmp_path)
    lake.append(
        batch(observation(3, time_at(7), temp_c=None, humidity=None, city=None))
    )
    lake.append(batch())

    files = data_files(tmp_path)
    assert initial_files < files
    assert sorted(file.rpartition("/")[0] for file in files) == [
        "weather/source=openweathermap/dt=2025-04-05/hour=07",
        "weather/source=openweathermap/dt=2025-04-05/hour=07",
        "weather/source=weatherapi/dt=2025-04-04/hour=23",
    ]
    assert (
        len(
            {
                pq.read_schema(tmp_path / file).remove_metadata().to_string()
                for file in files
            }
        )
        == 1
    )
    assert collect_sorted_tuples(lake.read(), "seq", "hour") == [
        (1, "07"),
        (1, "07"),
        (2, "23"),
        (3, "07"),
    ]
    assert collect_sorted_tuples(lake.read(last_date=date(2025, 4, 4)), "seq") == [(2,)]


def test_large_partition_is_written_by_multiple_tasks(spark, batch, tmp_path):
    large_df = batch(*[observation(seq) for seq in range(20_000)]).repartition(4)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        Lake(spark, str(tmp_path)).append(large_df)
    assert len(data_files(tmp_path)) > 1


@pytest.mark.parametrize(
    ("step", "call_no"), [("write_lines", 1), ("move", 1), ("move", 2), ("move", 4)]
)
def test_append_once_is_idempotent_after_failure(spark, batch, tmp_path, step, call_no):
    lake = Lake(spark, str(tmp_path))
    df = batch(*[observation(hour, time_at(hour)) for hour in range(4)])
    with stopped_at(Folder, step, call_no=call_no):
        lake.append_once(df, "night")
    files = lake.append_once(df, "night")
    assert (
        lake.append_once(df, "night")
        == files
        == sorted(str(tmp_path / file) for file in data_files(tmp_path))
    )
    assert collect_sorted_tuples(lake.read(), "seq") == [(0,), (1,), (2,), (3,)]


def test_append_does_not_commit_task_output_from_failed_job(spark, batch, tmp_path):
    orphaned_task_dir = (
        tmp_path / "weather/_temporary/0/task_202504050000_0001_m_000000"
    )
    write_landing_file(
        orphaned_task_dir / "source=openweathermap/dt=2025-04-05/hour=00",
        [observation(1)],
        OBSERVATION_SCHEMA,
    )
    lake = Lake(spark, str(tmp_path))
    lake.append(batch(observation(1)))
    assert collect_sorted_tuples(lake.read(), "seq") == [(1,)]


def test_append_once_rejects_path_traversal_in_batch_name(spark, batch, tmp_path):
    with pytest.raises(ValueError, match="batch name"):
        Lake(spark, str(tmp_path)).append_once(batch(), "../elsewhere")


def test_create_fails_if_path_already_exists(batch, tmp_path):
    write_landing_file(tmp_path, [observation(1)], OBSERVATION_SCHEMA)
    with pytest.raises(AnalysisException, match="already exists"):
        writes.create(batch(observation(2)), str(tmp_path))


@pytest.mark.parametrize("hourly_folders", [False, True])
def test_upsert_fully_replaces_older_rows_and_preserves_others(
    spark, batch, tmp_path, hourly_folders
):
    initial_df = batch(
        observation(1, time_at(-24)),
        observation(2),
        observation(5, time_at(1)),
        observation(6, city=None),
    )
    open_observation_table(spark, str(tmp_path), hourly_folders).upsert(initial_df)
    previous_day_files = {file for file in data_files(tmp_path) if "2025-04-04" in file}

    table = open_observation_table(spark, str(tmp_path))
    updates_df = batch(
        observation(3, temp_c=None),
        observation(4, time_at(1), 9.0),
        observation(7, city=None, temp_c=7.0),
    )
    for _ in range(2):
        table.upsert(updates_df)
        assert collect_sorted_tuples(table.read(), "seq", "temp_c") == [
            (1, 20.0),
            (3, None),
            (5, 20.0),
            (7, 7.0),
        ]
    assert previous_day_files < data_files(tmp_path)
    assert len(table.stored_folders()) == (3 if hourly_folders else 2)

    files = data_files(tmp_path)
    table.upsert(batch())
    assert data_files(tmp_path) == files


@pytest.mark.parametrize(("stored_wins_ties", "temp_c"), [(True, 1.0), (False, 2.0)])
def test_upsert_applies_configured_tie_breaker(
    spark, batch, tmp_path, stored_wins_ties, temp_c
):
    table = open_observation_table(spark, str(tmp_path))
    table.upsert(batch(observation(1, temp_c=1.0)))
    table.upsert(batch(observation(1, temp_c=2.0)), stored_wins_ties=stored_wins_ties)
    assert collect_sorted_tuples(table.read(), "temp_c") == [(temp_c,)]


WRITES = st.tuples(
    st.sampled_from([None, "Alda"]),
    st.integers(0, 6),
    st.integers(0, 2),
    st.integers(0, 2),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(WRITES, min_size=30, max_size=30))
def test_upsert_result_is_independent_of_batching(spark, tmp_path_factory, write_specs):
    batches, latest_by_key = defaultdict(list), {}
    for seq, (city, day, ingest_hour, batch_id) in enumerate(write_specs):
        batches[batch_id].append(
            observation(
                seq, time_at(24 * day), city=city, ingest_ts=time_at(ingest_hour)
            )
        )
        latest_by_key[city, day] = max(
            latest_by_key.get((city, day), (0, 0)), (ingest_hour, seq)
        )

    table = open_observation_table(spark, str(tmp_path_factory.mktemp("table")))
    for rows in batches.values():
        table.upsert(make_df(spark, rows, OBSERVATION_SCHEMA))
    assert collect_sorted_tuples(table.read(), "seq") == sorted(
        (seq,) for _, seq in latest_by_key.values()
    )


def test_upsert_writes_only_changed_rows_regardless_of_table_size(
    spark, batch, tmp_path
):
    for size in (10, 20_000):
        table_dir = tmp_path / str(size)
        table = open_observation_table(spark, str(table_dir))
        initial_rows = [observation(seq, city=str(seq)) for seq in range(size)]
        table.upsert(batch(*initial_rows))
        initial_files = data_files(table_dir)
        for _ in range(2):
            table.upsert(batch(*initial_rows[:5], observation(size, city="7")))
            assert [
                pq.read_metadata(table_dir / file).num_rows
                for file in data_files(table_dir) - initial_files
            ] == [1]
        assert initial_files < data_files(table_dir)
        assert (
            table.read().count()
            == read_observations(spark, str(table_dir)).count()
            == size
        )


def test_table_auto_compacts_at_threshold(spark, batch, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACT_AFTER", 2)
    table = open_observation_table(spark, str(tmp_path))
    table.upsert(batch(observation(1), observation(2, time_at(24))))
    unchanged_files = {file for file in data_files(tmp_path) if "2025-04-06" in file}
    for seq, expected_raw_rows in ((3, [(1,), (2,), (3,)]), (4, [(2,), (4,)])):
        table.upsert(batch(observation(seq)))
        assert (
            collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "seq")
            == expected_raw_rows
        )
        assert collect_sorted_tuples(table.read(), "seq") == [(2,), (seq,)]
    assert unchanged_files < data_files(tmp_path)


@pytest.mark.parametrize("moment", ["before the swap", "in mid swap", "after the swap"])
def test_interrupted_compaction_keeps_rows_readable_and_completes_on_next_upsert(
    spark, batch, tmp_path, moment
):
    table = open_observation_table(spark, str(tmp_path))
    table.upsert(batch(observation(0)))
    table.upsert(batch(observation(1), observation(2, time_at(1))))
    with stopped_at(writes, "replace_folders", after=moment == "after the swap"):
        table.compact()
    if moment == "in mid swap":
        shutil.rmtree(tmp_path / "dt=2025-04-05")
    for df in (
        table.read(),
        table.read(["2025-04-05"]),
        read_observations(spark, str(tmp_path)),
    ):
        assert collect_sorted_tuples(df, "seq") == [(1,), (2,)]

    table.upsert(batch(observation(0), observation(3, time_at(24))))
    assert (
        collect_sorted_tuples(table.read(), "seq")
        == collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "seq")
        == [(1,), (2,), (3,)]
    )


def test_upsert_rejects_incompatible_partition_layout(spark, batch, tmp_path):
    table = open_observation_table(
        spark, write_landing_file(tmp_path, [observation(1)], OBSERVATION_SCHEMA)
    )
    with pytest.raises(ValueError, match="outside dt="):
        table.upsert(batch(observation(2)))


def test_to_path_segment_returns_safe_distinct_segments(spark):
    names = ["../up", "a/b", "a%2Fb", "a\\b", "a\nb", "x" * 300, "x" * 301, "đồ_nẵm"]
    segments = evaluate(spark, to_path_segment(F.col("value")), names)
    assert len(set(segments.values())) == len(names)
    assert all(
        len(segment) < 250 and not set("/\\\n").intersection(segment)
        for segment in segments.values()
    )
    assert (segments["đồ_nẵm"], segments["a\nb"]) == ("đồ_nẵm", "a%0Ab")
