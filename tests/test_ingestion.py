"""Tests for ingesting polls as observations into the keyed table and the lake. Malformed bodies are intentional."""

from __future__ import annotations

import json
import re

import pytest

from skytally.plans.ingestion import jobs, manifests, normalize
from skytally.plans.ingestion.jobs import IngestReport
from skytally.schemas import (
    EXPORTED_OBSERVATION_SCHEMA,
    OPENWEATHERMAP,
    POLL_SCHEMA,
    READING_KEY,
    WEATHERAPI,
)
from skytally.storage.files import Folder
from skytally.storage.lake import Lake
from skytally.storage.tables import KeyedTable, open_observation_table
from tests.building import (
    ABSENT,
    time_at,
    data_files,
    make_df,
    write_landing_file,
    observation,
    poll,
    make_record,
    collect_records,
    collect_sorted_tuples,
)
from tests.failing import stopped_at


def test_both_providers_normalize_to_common_schema(spark):
    polls = [
        poll(1, make_record(WEATHERAPI, time_at(3)), source=WEATHERAPI, city="alda"),
        poll(2, make_record(OPENWEATHERMAP, time_at(3))),
    ]
    first, second = collect_records(
        normalize.to_observations(make_df(spark, polls, POLL_SCHEMA)).orderBy("seq")
    )
    assert (first["city"], first["obs_time_utc"], first["obs_type"]) == (
        "Alda",
        time_at(3),
        "current",
    )
    assert json.loads(first["raw"]) == {"cod": 200}
    assert (first["wind_speed_ms"], second["wind_speed_ms"]) == (10.0, 3.0)
    assert {name for name in first if first[name] != second[name]} == {
        "source",
        "wind_speed_ms",
        "ingest_ts",
        "seq",
    }


def test_null_and_mistyped_values_are_accepted_as_null(spark):
    polls = [
        poll(
            1,
            make_record(WEATHERAPI, wind_kph=None, temp_c="n/a", raw=None),
            source=WEATHERAPI,
        ),
        poll(2, make_record(wind_speed=None, city=7, raw=[1])),
    ]
    observations_df = normalize.to_observations(make_df(spark, polls, POLL_SCHEMA))
    assert collect_sorted_tuples(
        observations_df, "seq", "city", "temp_c", "humidity", "wind_speed_ms", "raw"
    ) == [
        (1, "Alda", None, 50.0, 0.0, None),
        (2, None, 20.0, 50.0, None, "[1]"),
    ]


def test_polls_are_accepted_or_rejected_with_first_matching_reason(spark):
    cases = [
        (poll(1, make_record(), status=203), "fetch_failed", None),
        (poll(2, None, status=None, source="other"), "fetch_failed", None),
        (poll(3, "junk", source="other"), "unknown_source", None),
        (poll(4, make_record()[:-1]), "bad_json", None),
        (poll(5, "[]"), "bad_json", None),
        (
            poll(6, make_record(temp_c=ABSENT, raw=ABSENT, dt=ABSENT, Temp_C=1)),
            "missing_key",
            "dt,raw,temp_c",
        ),
        (
            poll(7, make_record(), source=WEATHERAPI),
            "missing_key",
            "obs_time_utc,wind_kph",
        ),
        (poll(8, make_record(dt="1743811200")), "bad_time", None),
        (
            poll(
                9, make_record(WEATHERAPI, obs_time_utc=None, dt=0), source=WEATHERAPI
            ),
            "bad_time",
            None,
        ),
    ]
    polls_df = make_df(
        spark,
        [*(case[0] for case in cases), poll(10, make_record(dt=0, extra=1))],
        POLL_SCHEMA,
    )
    validated_df = normalize.validate_polls(polls_df)
    expected = [
        (row["seq"], row["body"], reason, missing_keys)
        for row, reason, missing_keys in cases
    ]
    assert (
        collect_sorted_tuples(
            normalize.rejected(validated_df), "seq", "body", "reason", "missing_keys"
        )
        == expected
    )
    assert collect_sorted_tuples(
        normalize.select_valid_observations(validated_df), "seq"
    ) == [(10,)]
    assert collect_sorted_tuples(
        normalize.extract_observation_keys(polls_df), *READING_KEY
    ) == collect_sorted_tuples(
        normalize.select_valid_observations(validated_df), *READING_KEY
    )


def test_preview_lists_at_most_five_partitions(spark):
    polls = [
        poll(hour, make_record(observed=time_at(hour)), cycle_id=size)
        for size in (5, 6)
        for hour in range(size)
    ]
    previews_df = manifests.preview_partitions(
        normalize.extract_observation_keys(make_df(spark, polls, POLL_SCHEMA))
    )
    first_five_paths = "; ".join(
        f"weather/source=openweathermap/dt=2025-04-05/hour=0{hour}" for hour in range(5)
    )
    assert collect_sorted_tuples(previews_df) == [
        (5, 5, first_five_paths),
        (6, 6, first_five_paths + " ..."),
    ]


def test_successive_poll_cycles_update_table_lake_and_audit(spark, tmp_path):
    table_path = str(tmp_path / "table")
    lake_path = str(tmp_path / "lake")
    repeated_record = make_record(WEATHERAPI, time_at(10))
    cycles = [
        (
            [
                poll(1, repeated_record, source=WEATHERAPI),
                poll(2, make_record(observed=time_at(10))),
            ],
            IngestReport(2, 0, 2, 0, 2),
        ),
        (
            [poll(3, repeated_record, source=WEATHERAPI)] * 2
            + [poll(4, None, status=404)],
            IngestReport(0, 1, 2, 1, 1),
        ),
        (
            [
                poll(5, make_record(observed=time_at(10), temp_c=None)),
                poll(6, make_record(observed=time_at(3))),
            ],
            IngestReport(1, 1, 2, 0, 2),
        ),
        ([poll(7, "{}")], IngestReport(rejected=1)),
    ]
    for index, (polls, expected_report) in enumerate(cycles):
        assert (
            jobs.ingest_polls(
                spark,
                write_landing_file(tmp_path / f"polls{index}", polls, POLL_SCHEMA),
                table_path,
                lake_path,
            )
            == expected_report
        )

    assert collect_sorted_tuples(
        open_observation_table(spark, table_path).read(), "seq", "temp_c"
    ) == [(3, 20.0), (5, None), (6, 20.0)]
    expected_archived = [
        (1, "10"),
        (2, "10"),
        (3, "10"),
        (3, "10"),
        (5, "10"),
        (6, "03"),
    ]
    assert (
        collect_sorted_tuples(Lake(spark, lake_path).read(), "seq", "hour")
        == expected_archived
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{lake_path}/rejects"), "reason"
    ) == [("fetch_failed",), ("missing_key",)]
    assert spark.read.parquet(f"{lake_path}/batch_audit").count() == len(cycles)


def test_empty_batch_writes_nothing(spark, tmp_path):
    polls_path = write_landing_file(tmp_path / "polls", [], POLL_SCHEMA)
    output_dir = tmp_path / "out"
    assert (
        jobs.ingest_polls(
            spark, polls_path, str(output_dir / "table"), str(output_dir / "lake")
        )
        == IngestReport()
    )
    assert not output_dir.exists()
    assert jobs.archive_polls(spark, polls_path, str(output_dir)).files == []
    assert not [file for file in output_dir.rglob("*") if file.is_file()]


def test_backfilled_exports_and_polls_share_lake_without_seq_collisions(
    spark, tmp_path
):
    lake_path = str(tmp_path / "lake")
    table_path = str(tmp_path / "table")
    exports = [
        observation(0, temp_c=float(n), import_id=n, obs_time_utc="2025-04-05")
        for n in (1, 2)
    ]
    jobs.archive_polls(
        spark,
        write_landing_file(
            tmp_path / "polls", [poll(1, make_record(observed=time_at(1)))], POLL_SCHEMA
        ),
        lake_path,
    )
    jobs.backfill_exports(
        spark,
        write_landing_file(tmp_path / "exports", exports, EXPORTED_OBSERVATION_SCHEMA),
        lake_path,
    )
    assert (
        len(
            {
                seq
                for (seq,) in collect_sorted_tuples(
                    Lake(spark, lake_path).read(), "seq"
                )
            }
            - {None}
        )
        == 3
    )

    jobs.merge_observations(spark, f"{lake_path}/weather", table_path)
    assert collect_sorted_tuples(
        open_observation_table(spark, table_path).read(), "obs_time_utc", "temp_c"
    ) == [(time_at(0), 2.0), (time_at(1), 20.0)]


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (Lake, "append_once", False),
        (KeyedTable, "upsert", False),
        (KeyedTable, "upsert", True),
    ],
    ids=["before both writes", "between them", "after both"],
)
def test_retry_completes_interrupted_batch(spark, tmp_path, owner, step, after):
    polls_path = write_landing_file(
        tmp_path / "polls",
        [poll(1, make_record()), poll(2, make_record()), poll(3, "")],
        POLL_SCHEMA,
    )
    table_path = str(tmp_path / "table")
    lake_path = str(tmp_path / "lake")
    with stopped_at(owner, step, after=after):
        jobs.ingest_polls(spark, polls_path, table_path, lake_path, batch="night")
    jobs.ingest_polls(spark, polls_path, table_path, lake_path, batch="night")

    assert collect_sorted_tuples(
        open_observation_table(spark, table_path).read(), "seq"
    ) == [(2,)]
    assert collect_sorted_tuples(Lake(spark, lake_path).read(), "seq") == [(1,), (2,)]
    assert collect_sorted_tuples(spark.read.parquet(f"{lake_path}/rejects"), "seq") == [
        (3,)
    ]
    audit_df = spark.read.parquet(f"{lake_path}/batch_audit")
    assert collect_sorted_tuples(
        audit_df, "upserted", "modified", "ops", "rejected", "n_files"
    ) == [(1, 1, 2, 1, 1)]


def test_named_archives_and_backfills_report_files_and_are_idempotent(spark, tmp_path):
    polls_path = write_landing_file(
        tmp_path / "polls",
        [poll(1, make_record()), poll(2, make_record(observed=time_at(1)))],
        POLL_SCHEMA,
    )
    exports_path = write_landing_file(
        tmp_path / "exports",
        [observation(0, import_id=1, obs_time_utc="2025-04-05")],
        EXPORTED_OBSERVATION_SCHEMA,
    )
    root = tmp_path / "lake"
    reports, rerun_reports = (
        [
            jobs.archive_polls(spark, polls_path, str(root), "night"),
            jobs.backfill_exports(spark, exports_path, str(root), "old"),
        ]
        for _ in range(2)
    )
    assert reports == rerun_reports and [
        (report.batch, report.n_files) for report in reports
    ] == [("night", 2), ("old", 1)]
    assert {*reports[0].files, *reports[1].files} == {
        str(root / file) for file in data_files(root)
    }
    assert Lake(spark, str(root)).read().count() == 3


@pytest.mark.parametrize("moves_before_the_stop", [0, 2, 4])
def test_archives_one_batch_per_ingest_hour_after_interruption(
    spark, tmp_path, moves_before_the_stop
):
    rows = [
        *(poll(minute, make_record()) for minute in (1, 1, 59, 60)),
        poll(2, make_record(observed=time_at(1))),
    ]
    polls_path = write_landing_file(
        tmp_path / "polls", [*rows, poll(200, "{}")], POLL_SCHEMA
    )
    root = tmp_path / "lake"
    with stopped_at(Folder, "move", call_no=moves_before_the_stop + 1):
        jobs.archive_hours(spark, polls_path, str(root))
    assert [
        report.n_files for report in jobs.archive_hours(spark, polls_path, str(root))
    ] == [2, 1]

    objects_df = manifests.list_stored_objects(Lake(spark, str(root)))
    assert collect_sorted_tuples(
        objects_df,
        "batch_tag",
        "hour",
        "row_count",
        "min_seq",
        "max_seq",
        "batch_files",
    ) == [
        ("20250405T120000", "00", 3, 1, 59, 2),
        ("20250405T120000", "01", 1, 2, 2, 2),
        ("20250405T130000", "00", 1, 60, 60, 1),
    ]
    assert {
        key for (key,) in collect_sorted_tuples(objects_df, "object_key")
    } == data_files(root)
    assert all(
        re.search(r"/hour=0./batch_20250405T1.0000_[0-9a-f]{8}\.parquet$", file)
        for file in data_files(root)
    )
