"""Tests for compaction, migration, repair, range reads and the daily summary."""

from __future__ import annotations

import json
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.plans.maintenance import compaction, history, migration, reconciliation
from skytally.plans.maintenance.daily_summary import DailySummary
from skytally.schemas import OBSERVATION_SCHEMA
from skytally.storage import writes
from skytally.storage.lake import Lake
from tests.building import (
    time_at,
    data_files,
    make_df,
    write_landing_file,
    observation,
    collect_records,
    collect_sorted_tuples,
)
from tests.failing import stopped_at

PARTITION_PATH = "weather/source=openweathermap/dt=2025-04-05"


def create_lake(spark, root, *batches) -> Lake:
    lake = Lake(spark, str(root))
    for rows in batches:
        lake.append(make_df(spark, rows, OBSERVATION_SCHEMA))
    return lake


def test_compaction_merges_files_and_removes_only_exact_duplicates(spark, tmp_path):
    duplicate = observation(1, city=None)
    first_batch = [
        duplicate,
        observation(2),
        observation(4, time_at(1)),
        observation(5, time_at(24)),
    ]
    second_batch = [duplicate, observation(3)]
    lake = create_lake(
        spark, tmp_path, first_batch, [*second_batch, observation(6, time_at(24))]
    )
    distinct_rows = set(collect_sorted_tuples(lake.read()))
    unaffected_files = {
        file
        for file in data_files(tmp_path)
        if not file.startswith(f"{PARTITION_PATH}/hour=00")
    }

    report_df = compaction.compact(spark, str(tmp_path), last_date=date(2025, 4, 5))
    assert collect_sorted_tuples(report_df.drop("source", "dt")) == [
        ("00", 4, 3, 1, 3, 2, 1),
        ("01", 1, 1, 4, 4, 1, 1),
    ]
    assert sorted(collect_sorted_tuples(lake.read()), key=str) == sorted(
        distinct_rows, key=str
    )
    assert unaffected_files < data_files(tmp_path)


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    create_lake(
        spark,
        tmp_path,
        *[[observation(100 * batch + row) for row in range(100)] for batch in range(5)],
    )
    [report] = collect_records(
        compaction.compact(spark, str(tmp_path), rows_per_file=125)
    )
    assert report["rows_after"] == 500
    assert 1 < report["files_after"] <= 4


@pytest.mark.parametrize("moment", ["before the swap", "in mid swap", "after the swap"])
def test_interrupted_compaction_loses_no_data(spark, tmp_path, moment):
    lake = create_lake(
        spark, tmp_path, [observation(1)], [observation(1), observation(2)]
    )
    with stopped_at(writes, "replace_folders", after=moment == "after the swap"):
        compaction.compact(spark, str(tmp_path))
    if moment == "in mid swap":
        shutil.rmtree(tmp_path / PARTITION_PATH / "hour=00")
    assert set(collect_sorted_tuples(lake.read(), "seq")) == {(1,), (2,)}

    compaction.compact(spark, str(tmp_path))
    assert collect_sorted_tuples(lake.read(), "seq") == [(1,), (2,)]
    assert len(data_files(tmp_path)) == 1


def test_migration_fixes_schema_drift_from_type_inference(spark, tmp_path):
    naive_time = time_at(7).replace(tzinfo=None)
    files = [
        {
            "seq": [1],
            "obs_time_utc": pa.array([time_at(7)], pa.timestamp("us", "UTC")),
            "humidity": [50.5],
        },
        {
            "seq": [2],
            "obs_time_utc": pa.array([naive_time], pa.timestamp("us")),
            "humidity": [51],
            "city": pa.nulls(1),
        },
        {"seq": [3], "obs_time_utc": ["2025-04-05T14:00+07:00"]},
        {
            "obs_time_utc": pa.array([naive_time], pa.timestamp("ns")),
            "source": ["openweathermap"],
            "raw": [{"cod": 200}],
        },
    ]
    for columns in files:
        write_landing_file(
            tmp_path / "drifted" / PARTITION_PATH / "hour=07", pa.table(columns)
        )
    source_root = str(tmp_path / "drifted")
    target_root = str(tmp_path / "lake")

    totals_df = migration.migrate(spark, source_root, target_root)
    assert collect_sorted_tuples(totals_df, "source", "row_count", "humidity_sum") == [
        ("openweathermap", 4, 101.5)
    ]
    rows = collect_records(Lake(spark, target_root).read().orderBy("seq"))
    assert {(row["obs_time_utc"], row["city"]) for row in rows} == {(time_at(7), None)}
    assert rows[0]["seq"] < 0
    assert json.loads(rows[0]["raw"]) == {"cod": 200}
    with pytest.raises(FileExistsError):
        migration.migrate(spark, source_root, target_root)


def test_migration_splits_large_file_across_tasks(spark, tmp_path, monkeypatch):
    partition_dir = tmp_path / "drifted" / PARTITION_PATH / "hour=07"
    partition_dir.mkdir(parents=True)
    arrow_table = pa.table(
        {"obs_time_utc": [time_at(7)] * 200, "humidity": list(range(200))}
    )
    pq.write_table(arrow_table, partition_dir / "large.parquet", row_group_size=10)
    partition_ids = set()
    original_append = Lake.append

    def spy_append(lake, df):
        partition_ids.update(df.select(F.spark_partition_id()).collect())
        original_append(lake, df)

    monkeypatch.setattr(Lake, "append", spy_append)
    migration.migrate(spark, str(tmp_path / "drifted"), str(tmp_path / "lake"))
    migrated_rows = collect_sorted_tuples(
        Lake(spark, str(tmp_path / "lake")).read(), "humidity", "seq"
    )
    assert len(partition_ids) > 1
    assert [humidity for humidity, _ in migrated_rows] == list(range(200))
    assert len({seq for _, seq in migrated_rows}) == 200


@pytest.mark.parametrize(
    ("column", "value"),
    [("humidity", "n/a"), ("lat", 2**53 + 1), ("ingest_ts", "noon")],
)
def test_migration_fails_on_invalid_or_lossy_cast(spark, tmp_path, column, value):
    columns = {
        "seq": [1],
        "obs_time_utc": ["2025-04-05T07:00"],
        "temp_c": ["20.5"],
        column: [value],
    }
    write_landing_file(
        tmp_path / "drifted" / PARTITION_PATH / "hour=07", pa.table(columns)
    )
    with pytest.raises(
        Exception,
        match=f"Cannot keep a value of {column} in .*hour=07/landed-000.parquet",
    ):
        migration.migrate(spark, str(tmp_path / "drifted"), str(tmp_path / "lake"))
    assert not data_files(tmp_path / "lake")


def test_range_read_scans_only_matching_partitions(spark, tmp_path):
    times = [
        time_at(0, 59),
        time_at(1, 29),
        time_at(1, 30),
        time_at(1, 30),
        time_at(2, 59),
        time_at(3),
        time_at(25, 45),
    ]
    create_lake(
        spark, tmp_path, [observation(seq, time) for seq, time in enumerate(times)]
    )
    for file in data_files(tmp_path):
        if not file.startswith(
            (f"{PARTITION_PATH}/hour=01", f"{PARTITION_PATH}/hour=02")
        ):
            # Corrupt out-of-range files so the test fails if they are read.
            (tmp_path / file).write_text("not Parquet")
    window_df = history.read_window(spark, str(tmp_path), time_at(1, 30), time_at(3))
    assert collect_sorted_tuples(window_df, "seq", "hour") == [(3, "01"), (4, "02")]


def test_drift_is_detected_and_repair_is_idempotent(spark, tmp_path):
    shared_row = observation(1, time_at(1))
    lake = create_lake(
        spark,
        tmp_path,
        [
            shared_row,
            observation(2, time_at(2)),
            observation(5, time_at(4)),
            observation(6, time_at(5)),
        ],
    )
    table_rows = [
        shared_row,
        observation(3, time_at(3), city=None),
        observation(4, time_at(4)),
        observation(7, time_at(5)),
    ]
    table_path = write_landing_file(tmp_path / "table", table_rows, OBSERVATION_SCHEMA)
    drift_path = str(tmp_path / "drift")

    counts_df = reconciliation.reconcile(spark, table_path, lake.path, drift_path)
    assert collect_sorted_tuples(counts_df, *reconciliation.DRIFT_CLASSES) == [
        (1, 1, 1, 1, 1)
    ]
    drift_classes = [
        name
        for _, name in collect_sorted_tuples(
            spark.read.parquet(drift_path), "obs_time_utc", "drift"
        )
    ]
    assert drift_classes == ["lake_only", "store_only", "store_behind", "lake_behind"]

    files_before = data_files(tmp_path)
    assert collect_sorted_tuples(
        reconciliation.repair_lake(spark, table_path, str(tmp_path)), "seq"
    ) == [(3,), (4,), (7,)]
    assert reconciliation.repair_lake(spark, table_path, str(tmp_path)).isEmpty()
    assert collect_sorted_tuples(lake.read(), "seq") == [(seq,) for seq in range(1, 8)]
    assert files_before < data_files(tmp_path)


def test_correction_updates_daily_max_without_rewriting_other_dates(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    summary.refresh(
        make_df(
            spark,
            [
                observation(1, time_at(-1)),
                observation(2, time_at(1), 50.0),
                observation(3),
            ],
            OBSERVATION_SCHEMA,
        )
    )
    previous_day_files = {file for file in data_files(tmp_path) if "2025-04-04" in file}

    for _ in range(2):
        summary.refresh(
            make_df(
                spark,
                [observation(4, time_at(1), 22.0), observation(5, time_at(2), -999.0)],
                OBSERVATION_SCHEMA,
            )
        )
        daily_rows = collect_sorted_tuples(
            summary.days.read(), "obs_date", "readings", "max_temp_c", "mean_temp_c"
        )
        assert daily_rows == [
            (date(2025, 4, 4), 1, 20.0, 20.0),
            (date(2025, 4, 5), 3, 22.0, 21.0),
        ]
    assert previous_day_files < data_files(tmp_path)


def test_as_of_readings_ignore_later_corrections(spark):
    rows = [
        observation(1, time_at(-2)),
        observation(2, time_at(-2), 9.0, ingest_ts=time_at(5)),
    ]
    rows += [
        observation(3, time_at(-30), ingest_ts=time_at(30)),
        observation(4, time_at(60), ingest_ts=time_at(-1)),
    ]
    as_of_df = history.get_readings_as_of(
        make_df(spark, rows, OBSERVATION_SCHEMA), first_moment=time_at(0), moments=4
    )
    assert collect_sorted_tuples(as_of_df, "as_of", "seq") == [
        (time_at(0), 1),
        (time_at(24), 2),
        (time_at(48), 2),
        (time_at(72), 4),
    ]


def test_reverting_to_earlier_values_creates_new_version(spark):
    rows = [
        observation(seq, temp_c=temp, ingest_ts=time_at(seq))
        for seq, temp in enumerate([5.0, 5.0, None, 5.0])
    ]
    versions_df = history.list_revisions(
        make_df(spark, [*rows, *rows, observation(9, time_at(1))], OBSERVATION_SCHEMA)
    )
    assert collect_sorted_tuples(
        versions_df, "version_no", "temp_c", "valid_from", "valid_to", "polls"
    ) == [
        (1, 5.0, time_at(0), time_at(2), 2),
        (2, None, time_at(2), time_at(3), 1),
        (3, 5.0, time_at(3), None, 1),
    ]
