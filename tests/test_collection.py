"""Tests for provider requests, message publishing and snapshot storage, run without network access."""

from __future__ import annotations

import io
import json
import math
import urllib.error
import urllib.request
from dataclasses import replace
from urllib.parse import parse_qs, urlsplit

import pytest

from skytally.plans.collection import jobs, payloads, queries, requests, snapshots
from skytally.plans.collection.messages import REJECT_TOPIC
from skytally.plans.collection.snapshots import SnapshotStore
from skytally.plans.ingestion.queries import union_providers
from skytally.plans.monitoring.queries import poll_completeness
from skytally.schemas import (
    DOUBLE,
    MESSAGE_TOPIC,
    OPENWEATHERMAP,
    RAW_TOPIC,
    RESPONSE_SCHEMA,
    TEXT,
    TOPIC_RECORD_SCHEMA,
    schema_of,
)
from skytally.session import ship_module_to_executors
from skytally.sources import http, topics
from skytally.sources.tables import load, table_path
from skytally.streaming.polling import start_polling
from skytally.streaming.publishing import start_publishing
from skytally.streaming.runs import StreamRun
from tests.building import (
    ABSENT,
    time_at,
    write_data_dir,
    make_df,
    write_landing_file,
    payload,
    make_response,
    collect_sorted_tuples,
)
from tests.failing import stopped_at

ship_module_to_executors(__name__)

# Dummy value for these tests; not a real credential.
SECRET = "made up/secret"

GOOD_PAYLOAD = payload()
PROVIDERS = [
    {
        "source": OPENWEATHERMAP,
        "url_prefix": "https://feed.invalid/now?q=",
        "url_suffix": "&units=metric",
    }
]


def made_up_provider(url: str, timeout_sec: float) -> tuple[int, str]:
    params = parse_qs(urlsplit(url).query)
    if params.get("appid") != [SECRET]:
        return 401, "{}"
    if params["q"] == ["Slow"]:
        raise TimeoutError(f"{url} took over {timeout_sec} s")
    return (
        (404, f"unknown to {SECRET}")
        if params["q"] == ["Lost"]
        else (200, GOOD_PAYLOAD)
    )


def make_fetcher(calls_per_second: float = math.inf, workers: int = 2) -> http.Fetcher:
    return http.Fetcher(
        {OPENWEATHERMAP: {"appid": SECRET}},
        calls_per_second,
        workers,
        transport=made_up_provider,
    )


def set_up_collector(
    tmp_path, city_list: str, intervals: tuple[int | None, ...] = (None,)
) -> tuple[str, str, str]:
    """Write the collector's input tables and return the runs path, providers path and data directory."""
    data_dir = tmp_path / "data"
    runs = [
        {"run_id": n, "city_list": city_list, "interval_sec": seconds}
        for n, seconds in enumerate(intervals, 1)
    ]
    write_data_dir(data_dir, providers=PROVIDERS, collector_runs=runs)
    for output_table in ("api_responses", "provider_polls", "poll_cycles"):
        (data_dir / f"{output_table}.parquet").unlink()
    return (
        table_path(str(data_dir), "collector_runs"),
        table_path(str(data_dir), "providers"),
        str(data_dir),
    )


def test_collection_is_idempotent_and_redacts_secrets(spark, tmp_path):
    runs_path, providers_path, data_dir = set_up_collector(
        tmp_path, "Alda, Lost, Slow, Alda"
    )
    jobs.collect_responses(
        spark, runs_path, providers_path, data_dir, make_fetcher(), batch="night"
    )
    first_run_rows = collect_sorted_tuples(load(spark, data_dir, "api_responses"))
    jobs.collect_responses(
        spark, runs_path, providers_path, data_dir, make_fetcher(), batch="night"
    )

    responses_df = load(spark, data_dir, "api_responses")
    assert collect_sorted_tuples(responses_df) == first_run_rows
    assert len({row[0] for row in first_run_rows}) == 4
    assert collect_sorted_tuples(responses_df, "city", "status", "body", "error") == [
        ("Alda", 200, GOOD_PAYLOAD, None),
        ("Alda", 200, GOOD_PAYLOAD, None),
        ("Lost", 404, "unknown to ***", None),
        (
            "Slow",
            None,
            None,
            "TimeoutError: https://feed.invalid/now?q=Slow&units=metric&appid=*** took over 10.0 s",
        ),
    ]
    assert SECRET not in repr(make_fetcher())
    assert (
        collect_sorted_tuples(
            union_providers(spark, data_dir), "city", "obs_time_utc", "temp_c"
        )
        == [("Alda", time_at(0), 20.0)] * 2
    )


def test_requests_are_rate_limited(spark, tmp_path):
    runs_path, providers_path, data_dir = set_up_collector(tmp_path, "A,B,C,D")
    jobs.collect_responses(
        spark,
        runs_path,
        providers_path,
        data_dir,
        make_fetcher(calls_per_second=5, workers=1),
    )
    ingest_times = [
        ts
        for (ts,) in collect_sorted_tuples(
            load(spark, data_dir, "api_responses"), "ingest_ts"
        )
    ]
    assert (ingest_times[-1] - ingest_times[0]).total_seconds() >= 0.5


def run_poller_once(
    spark, tmp_path, paths: tuple[str, str, str], minutes: float
) -> None:
    """Run the poller for a single schedule check with a frozen clock."""
    fetcher = replace(make_fetcher(), clock=lambda now=time_at(0, minutes): now)
    run = StreamRun(f"{tmp_path}/state", True)
    start_polling(spark, *paths, fetcher, run).awaitTermination()


def test_each_run_polls_at_its_own_interval(spark, tmp_path):
    paths = set_up_collector(tmp_path, "Alda, Lost", intervals=(60, 900))
    for minutes in (0, 0.99, 1, 2, 15):
        run_poller_once(spark, tmp_path, paths, minutes)
    cycle_starts = collect_sorted_tuples(
        load(spark, paths[2], "poll_cycles"), "run_id", "started_at"
    )
    assert cycle_starts == [
        (1, time_at(0)),
        (1, time_at(0, 1)),
        (1, time_at(0, 2)),
        (1, time_at(0, 15)),
        (2, time_at(0)),
        (2, time_at(0, 15)),
    ]
    assert (
        collect_sorted_tuples(
            poll_completeness(spark, paths[2]), "expected", "landed", "missing"
        )
        == [(2, 2, 0)] * 6
    )
    ingest_times = [
        ts
        for _, ts in collect_sorted_tuples(
            load(spark, paths[2], "provider_polls"), "seq", "ingest_ts"
        )
    ]
    assert ingest_times == sorted(ingest_times)


def test_poller_completes_interrupted_cycles_on_restart(spark, tmp_path):
    paths = set_up_collector(tmp_path, "Alda, Lost")
    with stopped_at(http.Fetcher, "fetch"):
        run_poller_once(spark, tmp_path, paths, 0)
    run_poller_once(spark, tmp_path, paths, 1)
    assert collect_sorted_tuples(
        poll_completeness(spark, paths[2]), "expected", "landed"
    ) == [(2, 2)]


def test_empty_city_list_makes_no_requests(spark, tmp_path):
    runs_path, providers_path, data_dir = set_up_collector(tmp_path, " , ")
    jobs.collect_responses(spark, runs_path, providers_path, data_dir, make_fetcher())
    assert collect_sorted_tuples(
        poll_completeness(spark, data_dir), "expected", "landed"
    ) == [(0, 0)]


def test_http_get_returns_error_responses_and_rejects_non_http_urls(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", None, io.BytesIO(f"ồ {timeout}".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http.http_get("https://feed.invalid/now", 10.0) == (429, "ồ 10.0")
    with pytest.raises(ValueError, match="http"):
        http.http_get("file:///somewhere", 10.0)


def test_loads_credentials_from_environment():
    # Dummy credentials for this test.
    environment = {
        "SKYTALLY_CREDENTIALS_WEATHERAPI": "key=made-up&plan=free",
        "HOME": "/nowhere",
    }
    assert http.load_credentials(environment) == {
        "weatherapi": {"key": "made-up", "plan": "free"}
    }


def test_cross_join_handles_many_providers(spark):
    requests_df = requests.cross_join_providers(
        spark.range(2).toDF("row"), spark.range(5000)
    )
    assert collect_sorted_tuples(requests_df) == [
        (row, provider) for row in range(2) for provider in range(5000)
    ]


def test_flattens_payloads_using_configured_paths(spark):
    responses_df = make_df(
        spark,
        [
            make_response(
                1, '{"at": [{"n": "Alda", "t": "n/a"}], "t": 3}', source="other"
            )
        ],
        RESPONSE_SCHEMA,
    )
    schema = schema_of(name=TEXT, inner=DOUBLE, outer=DOUBLE, unmapped=DOUBLE)
    paths = {"other": {"name": "at[0].n", "inner": "at[0].t", "outer": "t"}}
    assert collect_sorted_tuples(
        payloads.flatten_payloads(responses_df, paths, schema)
    ) == [(1, "other", "Alda", None, 3.0, None)]


def read_published_payloads(spark, root, topic: str) -> list[dict]:
    return [
        json.loads(text)
        for (text,) in collect_sorted_tuples(
            topics.FileTopics(str(root)).read(spark, [topic]), "payload"
        )
    ]


def test_publishes_five_field_messages_and_reports_rejects(spark, tmp_path):
    two_conditions = payload(
        None, weather=[{"description": "mist"}, {"description": "rain"}]
    )
    responses = [
        make_response(1, two_conditions, city="ALDA"),
        make_response(2, payload(weather=[])),
        make_response(3, "{}"),
    ]
    responses += [
        make_response(4, payload(), status=203),
        make_response(5, payload(), source="weatherapi"),
    ]
    jobs.publish_messages(
        spark,
        write_landing_file(tmp_path / "responses", responses, RESPONSE_SCHEMA),
        str(tmp_path / "topics"),
    )

    expected_fields = {
        "temperature": None,
        "humidity": 50,
        "weather": "mist",
        "timestamp": "2025-04-05T12:01:00.000000",
    }
    assert read_published_payloads(spark, tmp_path / "topics", MESSAGE_TOPIC) == [
        {"city": "ALDA", **expected_fields}
    ]
    rejects = read_published_payloads(spark, tmp_path / "topics", REJECT_TOPIC)
    assert [(reject["response_id"], reject["state"]) for reject in rejects] == [
        (2, "incomplete"),
        (3, "empty"),
        (4, "failed"),
    ]


def test_raw_payloads_are_published_with_all_fields(spark, tmp_path):
    document = {"unknown": [None, "two\nlines"], "ồ": {}}
    bodies = [json.dumps(document, indent=2)] * 2 + ["{}", "null", "[1]", None]
    responses_path = write_landing_file(
        tmp_path / "responses",
        [make_response(1, body) for body in bodies],
        RESPONSE_SCHEMA,
    )
    jobs.publish_raw_payloads(spark, responses_path, str(tmp_path / "topics"))
    assert read_published_payloads(spark, tmp_path / "topics", RAW_TOPIC) == [
        document,
        document,
    ]


def test_stream_and_batch_publishers_share_root_and_match_query_output(
    spark, tiny_dir, tmp_path
):
    responses_path = table_path(tiny_dir, "api_responses")
    root = str(tmp_path / "topics")
    start_publishing(
        spark, responses_path, root, StreamRun(str(tmp_path / "checkpoint"), once=True)
    ).awaitTermination()
    jobs.publish_raw_payloads(spark, responses_path, root)
    jobs.publish_messages(spark, responses_path, root)

    def read_topic(topic: str) -> list[tuple]:
        return collect_sorted_tuples(
            topics.FileTopics(root).read(spark, [topic]), "payload"
        )

    assert (
        read_topic(RAW_TOPIC)
        == collect_sorted_tuples(queries.raw_message_sink(spark, tiny_dir), "value")
        != []
    )
    assert read_topic(MESSAGE_TOPIC) == sorted(
        2 * collect_sorted_tuples(queries.serialize_messages(spark, tiny_dir), "value")
    )


def test_subscriber_can_start_before_any_publisher(spark, tmp_path):
    root = str(tmp_path / "topics")
    responses_path = write_landing_file(
        tmp_path / "responses", [make_response(1, payload())], RESPONSE_SCHEMA
    )
    stream_df = topics.FileTopics(root).subscribe(spark, [MESSAGE_TOPIC, RAW_TOPIC], {})
    subscriber = stream_df.writeStream.format("memory").queryName("deliveries").start()
    try:
        start_publishing(
            spark,
            responses_path,
            root,
            StreamRun(str(tmp_path / "checkpoint"), once=True),
        ).awaitTermination()
        jobs.publish_raw_payloads(spark, responses_path, root)
        subscriber.processAllAvailable()
    finally:
        subscriber.stop()
    assert collect_sorted_tuples(spark.table("deliveries"), "topic") == [
        (RAW_TOPIC,),
        (MESSAGE_TOPIC,),
    ]


def test_converts_kafka_rows_to_topic_records(spark):
    kafka_schema = (
        "value binary, topic string, partition int, offset long, timestamp timestamp"
    )
    records_df = topics.to_topic_records(
        make_df(spark, [("ồ".encode(), RAW_TOPIC, 2, 7, time_at(1))], kafka_schema)
    )
    assert (records_df.schema, collect_sorted_tuples(records_df)) == (
        TOPIC_RECORD_SCHEMA,
        [(7, RAW_TOPIC, 2, time_at(1), "ồ")],
    )


def test_parses_client_options_from_kafka_url():
    connection = topics.open_topics(
        "kafka://a.invalid:1,b.invalid:2?security.protocol=SSL"
    ).connection
    assert connection == {
        "kafka.bootstrap.servers": "a.invalid:1,b.invalid:2",
        "kafka.security.protocol": "SSL",
    }


def test_only_newer_successful_fetch_overwrites_snapshot(spark, tmp_path):
    root = tmp_path / "snapshots"
    objects_dir = tmp_path / "snapshots" / "weather_data"
    first_batch = [
        make_response(5, payload(5), city="Bel Mar"),
        make_response(6, payload(6)),
        make_response(7, payload(7), city="../Cor"),
    ]
    jobs.update_snapshots(
        spark,
        write_landing_file(tmp_path / "first", first_batch, RESPONSE_SCHEMA),
        str(root),
    )
    original_mtime = (objects_dir / "..%2Fcor.json").stat().st_mtime_ns

    second_batch = [
        make_response(8, payload(8, weather=ABSENT), city="bel_mar"),
        make_response(1, payload(1)),
    ]
    second_batch += [
        make_response(9, "{}"),
        make_response(10, payload(10), city="../Cor", status=500),
    ]
    for _ in range(2):
        jobs.update_snapshots(
            spark,
            write_landing_file(tmp_path / "second", second_batch, RESPONSE_SCHEMA),
            str(root),
        )

    stored_temps = {
        file.name: json.loads(file.read_text())["main"]["temp"]
        for file in objects_dir.iterdir()
    }
    assert stored_temps == {"bel_mar.json": 8, "alda.json": 6, "..%2Fcor.json": 7}
    assert (objects_dir / "..%2Fcor.json").stat().st_mtime_ns == original_mtime
    store = SnapshotStore(spark, str(root))
    assert collect_sorted_tuples(
        store.find("bel_mar"), "object_key", "response_id"
    ) == [("weather_data/bel_mar.json", 8)]
    assert collect_sorted_tuples(store.failures.read(), "response_id", "state") == [
        (9, "empty"),
        (10, "failed"),
    ]


def test_snapshot_index_matches_stored_objects_after_restart(spark, tmp_path):
    cities = ["a/b", "100%", "é" * 150, " hidden", "Alda"]
    responses_path = write_landing_file(
        tmp_path / "in",
        [make_response(n, payload(n), city=city) for n, city in enumerate(cities)],
        RESPONSE_SCHEMA,
    )
    with stopped_at(snapshots, "put_documents"):
        jobs.update_snapshots(spark, responses_path, str(tmp_path))
    jobs.update_snapshots(spark, responses_path, str(tmp_path))

    rows = collect_sorted_tuples(
        SnapshotStore(spark, str(tmp_path)).read(),
        "response_id",
        "object_key",
        "stored_key",
        "document",
    )
    assert (
        [(tmp_path / row[2]).read_text() for row in rows]
        == [row[3] for row in rows]
        == [*map(payload, range(5))]
    )
    assert [object_key == stored_key for _, object_key, stored_key, _ in rows] == [
        False,
        False,
        False,
        True,
        True,
    ]

    original_mtimes = [
        file.stat().st_mtime_ns
        for file in sorted((tmp_path / "weather_data").iterdir())
    ]
    jobs.update_snapshots(spark, responses_path, str(tmp_path))
    assert [
        file.stat().st_mtime_ns
        for file in sorted((tmp_path / "weather_data").iterdir())
    ] == original_mtimes
