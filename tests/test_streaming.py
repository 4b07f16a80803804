"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from skytally.plans.forecasting.profiles import ProfileModel, train_profile_model
from skytally.plans.ingestion.jobs import merge_observations
from skytally.schemas import MESSAGE_TOPIC, POLL_SCHEMA, TOPIC_RECORD_SCHEMA, WEATHERAPI
from skytally.sources.tables import load, table_path
from skytally.sources.topics import FileTopics
from skytally.sqlspec import build_sql
from skytally.storage.lake import Lake
from skytally.storage.records import RecordTable
from skytally.storage.tables import KeyedTable, open_observation_table
from skytally.streaming import (
    board,
    heat_alerts,
    hourly,
    rain_episodes,
    record_tables,
    windows,
)
from skytally.streaming.disagreement import read_disagreements, start_disagreement_watch
from skytally.streaming.heat_alerts import read_heat_alerts
from skytally.streaming.ingestion import find_late_keys, start_ingestion
from skytally.streaming.publishing import start_publishing
from skytally.streaming.rain_episodes import read_rain_episodes
from skytally.streaming.records import MESSAGE_ID_COLUMNS, parse_valid_messages
from skytally.streaming.runs import StreamRun
from tests.building import (
    time_at,
    write_landing_file,
    make_message,
    poll,
    make_record,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql
from tests.failing import stopped_at

StreamStarter = Callable[[str, StreamRun], StreamingQuery]

ARRIVAL_ORDER_COLUMNS = {
    "topic_records": "appended_at",
    "provider_polls": "ingest_ts",
    "api_responses": "response_id",
}


def make_catch_up_run(checkpoint: Path) -> StreamRun:
    return StreamRun(
        str(checkpoint), once=True, source_options={"maxFilesPerTrigger": "1"}
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash between writing and committing the last batch, so it is replayed on restart."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


class StreamReplay:
    """Feed a sample table to a job in three batches, with a restart and a batch replay before the third."""

    def __init__(self, data_dir: str, work_dir: Path):
        self.data_dir = data_dir
        self.landing = work_dir / "landing"
        self.checkpoint = work_dir / "checkpoint"
        self.out = str(work_dir / "out")

    def feed(
        self,
        table: str,
        start_query: StreamStarter,
        redeliver: bool = False,
        backwards: bool = False,
    ) -> None:
        rows = pq.read_table(table_path(self.data_dir, table)).sort_by(
            ARRIVAL_ORDER_COLUMNS[table]
        )
        batch_size = -(-rows.num_rows // 3)
        batches = [rows.slice(i * batch_size, batch_size) for i in range(3)][
            :: -1 if backwards else 1
        ]
        if redeliver:
            batches[2] = pa.concat_tables(
                [batches[0][:20], batches[1][-20:], batches[2]]
            )

        write_landing_file(self.landing, batches[0])
        start_query(
            write_landing_file(self.landing, batches[1]),
            make_catch_up_run(self.checkpoint),
        ).awaitTermination()
        delete_last_commit(self.checkpoint)
        start_query(
            write_landing_file(self.landing, batches[2]),
            make_catch_up_run(self.checkpoint),
        ).awaitTermination()

    def feed_backlog(
        self, table: str, split_column: str, start_query: StreamStarter
    ) -> None:
        """Feed four files that each span the full time range, so events arrive far out of order across batches."""
        rows = pq.read_table(table_path(self.data_dir, table)).sort_by(
            ARRIVAL_ORDER_COLUMNS[table]
        )
        for bucket in range(4):
            input_dir = write_landing_file(
                self.landing, rows.filter(rows[split_column].to_numpy() % 4 == bucket)
            )
            if bucket == 1:
                start_query(
                    input_dir, make_catch_up_run(self.checkpoint)
                ).awaitTermination()
                delete_last_commit(self.checkpoint)
        start_query(input_dir, make_catch_up_run(self.checkpoint)).awaitTermination()

    def expected(self, query_name: str) -> pa.Table:
        return run_sql(build_sql(query_name), self.data_dir)


@pytest.fixture
def replay(data_dir, tmp_path) -> StreamReplay:
    return StreamReplay(data_dir, tmp_path)


def test_ingestion_recovers_from_failure_between_lake_and_table_writes(spark, tmp_path):
    polls_dir = write_landing_file(
        tmp_path / "polls",
        [poll(1, make_record()), poll(2, make_record())],
        POLL_SCHEMA,
    )
    args = (
        spark,
        polls_dir,
        str(tmp_path / "table"),
        str(tmp_path / "lake"),
        make_catch_up_run(tmp_path / "checkpoint"),
    )
    with stopped_at(KeyedTable, "upsert"):
        start_ingestion(*args).awaitTermination()
    start_ingestion(*args).awaitTermination()
    assert collect_sorted_tuples(
        open_observation_table(spark, str(tmp_path / "table")).read(), "seq"
    ) == [(2,)]
    assert collect_sorted_tuples(Lake(spark, str(tmp_path / "lake")).read(), "seq") == [
        (1,),
        (2,),
    ]


def test_publisher_and_hourly_consumer_match_reference_sql(spark, replay, tmp_path):
    topics_dir = f"{replay.out}/topics"
    hourly_dir = f"{replay.out}/hourly"
    consumer_checkpoint = tmp_path / "consumer"

    def publish_and_consume(responses_dir: str, run: StreamRun) -> StreamingQuery:
        start_publishing(spark, responses_dir, topics_dir, run).awaitTermination()
        if consumer_checkpoint.exists():
            delete_last_commit(consumer_checkpoint)
        return hourly.start_hourly_totals(
            spark, topics_dir, hourly_dir, make_catch_up_run(consumer_checkpoint)
        )

    replay.feed("api_responses", publish_and_consume)
    published_df = (
        FileTopics(topics_dir)
        .read(spark, [MESSAGE_TOPIC])
        .withColumnRenamed("payload", "value")
    )
    assert_same_rows(published_df, replay.expected("message_sink"))
    assert_same_rows(
        hourly.read_hourly_totals(spark, hourly_dir),
        replay.expected("stream_collect_to_hourly"),
    )


def test_records_are_routed_to_archive_or_dead_letter_table(spark, replay):
    paths = f"{replay.out}/archive", f"{replay.out}/dead"
    replay.feed(
        "topic_records",
        lambda input_dir, run: record_tables.start_archiving(
            spark, input_dir, *paths, run
        ),
        redeliver=True,
    )
    archive = record_tables.open_archive_table(spark, paths[0])
    dead_letters = record_tables.open_dead_letter_table(spark, paths[1])
    assert_same_rows(archive.read(), replay.expected("stream_topic_to_table"))
    distinct_count = load(spark, replay.data_dir, "topic_records").distinct().count()
    assert (
        archive.read().count()
        + dead_letters.read().filter("reason IS NOT NULL").count()
        == distinct_count
    )


# Event-time streams by query name: (source table, backlog split column, start function, output reader).
EVENT_TIME_STREAMS = {
    "stream_window_weather": (
        "topic_records",
        "partition_no",
        windows.start_windows,
        windows.read_windows,
    ),
    "stream_heat_alerts": (
        "topic_records",
        "partition_no",
        heat_alerts.start_heat_alerts,
        read_heat_alerts,
    ),
    "stream_rain_sessions": (
        "topic_records",
        "partition_no",
        rain_episodes.start_rain_episodes,
        read_rain_episodes,
    ),
    "stream_provider_disagreement": (
        "provider_polls",
        "seq",
        start_disagreement_watch,
        read_disagreements,
    ),
}


@pytest.mark.parametrize(
    "arrival", ["in order with redeliveries", "as a split backlog"]
)
@pytest.mark.parametrize("query", EVENT_TIME_STREAMS)
def test_on_time_rows_are_processed_exactly_once(spark, replay, query, arrival):
    table, split_column, start_query, read_output = EVENT_TIME_STREAMS[query]
    assert read_output(spark, replay.out).isEmpty()
    if arrival == "as a split backlog":
        replay.feed_backlog(
            table,
            split_column,
            lambda input_dir, run: start_query(spark, input_dir, replay.out, run),
        )
    else:
        replay.feed(
            table,
            lambda input_dir, run: start_query(spark, input_dir, replay.out, run),
            redeliver=True,
        )
    assert_same_rows(read_output(spark, replay.out), replay.expected(query))


@pytest.mark.parametrize(
    "owner", [KeyedTable, RecordTable], ids=["before the totals", "before the offsets"]
)
def test_retried_batch_is_counted_once(spark, tmp_path, owner):
    def process_messages(*messages) -> None:
        records_dir = write_landing_file(
            tmp_path / "records", messages, TOPIC_RECORD_SCHEMA
        )
        windows.start_windows(
            spark,
            records_dir,
            f"{tmp_path}/out",
            make_catch_up_run(tmp_path / "checkpoint"),
        ).awaitTermination()

    process_messages(make_message(1, time_at(1)))
    with stopped_at(owner, "append"):
        process_messages(
            make_message(1, time_at(1)), make_message(2, time_at(1, 14), temperature=30)
        )
    process_messages(make_message(2, time_at(1, 14), temperature=30))
    actual = collect_sorted_tuples(
        windows.read_windows(spark, f"{tmp_path}/out"),
        "window_start",
        "messages",
        "mean_temperature",
    )
    assert actual == [(time_at(0, minutes), 2, 25.0) for minutes in (15, 30, 45, 60)]


def test_board_keeps_latest_conditions_when_batches_arrive_in_reverse(spark, replay):
    replay.feed(
        "topic_records",
        lambda input_dir, run: board.start_board(spark, input_dir, replay.out, run),
        backwards=True,
    )
    actual_df = (
        board.open_board_table(spark, replay.out).read().drop(*MESSAGE_ID_COLUMNS)
    )
    assert_same_rows(actual_df, replay.expected("stream_latest_conditions"))


def test_late_message_splits_open_alert(spark, tmp_path):
    def process_messages(*messages) -> list[tuple]:
        records_dir = write_landing_file(
            tmp_path / "records", messages, TOPIC_RECORD_SCHEMA
        )
        alerts_dir = str(tmp_path / "alerts")
        heat_alerts.start_heat_alerts(
            spark, records_dir, alerts_dir, make_catch_up_run(tmp_path / "checkpoint")
        ).awaitTermination()
        return collect_sorted_tuples(read_heat_alerts(spark, alerts_dir).drop("city"))

    hot_messages = [
        make_message(1, time_at(1), temperature=35),
        make_message(2, time_at(2), temperature=30),
        make_message(3, time_at(3), temperature=32),
    ]
    assert process_messages(*hot_messages) == [(time_at(1), None, 35.0)]
    with stopped_at(KeyedTable, "append"):
        process_messages(
            make_message(4, time_at(2, 30), appended=time_at(4), temperature=29.9),
            make_message(5, time_at(20), temperature=31),
        )
    assert process_messages(make_message(6, time_at(30), temperature=10)) == [
        (time_at(1), time_at(2, 30), 35.0),
        (time_at(3), time_at(30), 32.0),
    ]


def test_late_redelivery_does_not_reopen_alert(spark, tmp_path):
    hot_message = make_message(1, time_at(1), temperature=35)
    cool_message = make_message(2, time_at(2))
    for batch in (
        [hot_message, cool_message, make_message(3, time_at(20))],
        [hot_message],
        [hot_message, cool_message, make_message(4, time_at(40))],
    ):
        records_dir = write_landing_file(
            tmp_path / "records", batch, TOPIC_RECORD_SCHEMA
        )
    alerts_dir = str(tmp_path / "alerts")
    heat_alerts.start_heat_alerts(
        spark, records_dir, alerts_dir, make_catch_up_run(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(read_heat_alerts(spark, alerts_dir)) == [
        ("Alda", time_at(1), time_at(2), 35.0)
    ]


def test_late_message_merges_episodes_despite_future_dated_event(spark, tmp_path):
    rain_fields = {"weather": "Light RAIN"}
    episodes_dir = str(tmp_path / "episodes")
    checkpoint = tmp_path / "checkpoint"
    future_message = make_message(
        3, time_at(500), appended=time_at(2), city="Bel", **rain_fields
    )
    write_landing_file(
        tmp_path / "records",
        [
            make_message(1, time_at(1), **rain_fields),
            make_message(2, time_at(2), **rain_fields),
            future_message,
        ],
        TOPIC_RECORD_SCHEMA,
    )
    late_messages = [
        make_message(4, time_at(1, 30), appended=time_at(3, 30), **rain_fields),
        make_message(5, time_at(1, 29), appended=time_at(3, 30), **rain_fields),
    ]
    records_dir = write_landing_file(
        tmp_path / "records", late_messages, TOPIC_RECORD_SCHEMA
    )

    rain_episodes.start_rain_episodes(
        spark, records_dir, episodes_dir, make_catch_up_run(checkpoint)
    ).awaitTermination()
    episodes_df = read_rain_episodes(spark, episodes_dir)
    assert collect_sorted_tuples(episodes_df) == [
        ("Alda", time_at(1), time_at(2), 3),
        ("Bel", time_at(500), time_at(500), 1),
    ]


def test_polls_join_across_hour_boundary_despite_late_arrival(spark, tmp_path):
    def make_warm_poll(seq: int, hours: int, minutes: float) -> dict:
        return poll(
            seq,
            make_record(WEATHERAPI, temp_c=22.0),
            source=WEATHERAPI,
            ingest_ts=time_at(hours, minutes),
        )

    cool_polls = [
        poll(2, make_record(), ingest_ts=time_at(1, 5)),
        poll(3, make_record(), ingest_ts=time_at(1, 5.01)),
    ]
    for batch in (
        [make_warm_poll(1, 0, 55)],
        [make_warm_poll(20, 20, 0), poll(21, make_record(), ingest_ts=time_at(20, 30))],
        cool_polls,
    ):
        polls_dir = write_landing_file(tmp_path / "polls", batch, POLL_SCHEMA)
    start_disagreement_watch(
        spark, polls_dir, f"{tmp_path}/out", make_catch_up_run(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(
        read_disagreements(spark, f"{tmp_path}/out"),
        "weatherapi_seq",
        "openweathermap_seq",
    ) == [(1, 2)]


def test_temperature_anomalies_match_reference_sql(spark, replay):
    def start_query(records_dir: str, run: StreamRun) -> StreamingQuery:
        lake_path = table_path(replay.data_dir, "observation_lake")
        return record_tables.start_unusual_watch(
            spark, records_dir, lake_path, replay.out, run
        )

    replay.feed("topic_records", start_query, redeliver=True)
    anomalies_df = record_tables.open_anomaly_table(spark, replay.out).read()
    assert_same_rows(anomalies_df, replay.expected("stream_unusual_temperatures"))


def test_streaming_forecasts_match_batch_predictions(spark, replay):
    model_dir = f"{replay.out}/model"
    forecasts_dir = f"{replay.out}/forecasts"
    train_profile_model(
        spark, table_path(replay.data_dir, "observation_lake"), model_dir
    )

    def start_query(records_dir: str, run: StreamRun) -> StreamingQuery:
        return record_tables.start_forecasting(
            spark, records_dir, model_dir, forecasts_dir, run
        )

    replay.feed("topic_records", start_query, redeliver=True)
    forecasts_df = record_tables.open_forecast_table(spark, forecasts_dir).read()
    messages_df = parse_valid_messages(
        load(spark, replay.data_dir, "topic_records").distinct()
    )
    expected_df = ProfileModel(spark, model_dir).predict(
        messages_df.filter("temperature BETWEEN -90 AND 60")
    )
    assert_same_rows(forecasts_df, expected_df.select(*forecasts_df.columns))
