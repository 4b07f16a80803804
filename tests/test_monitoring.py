"""Edge-case tests for the monitoring rules, with hand-computed expected results."""

from __future__ import annotations

import math

from skytally.plans.monitoring import (
    aliases,
    calls,
    coverage,
    deliveries,
    payload_shapes,
    quality,
)
from skytally.schemas import (
    OBSERVATION_SCHEMA,
    POLL_SCHEMA,
    RESPONSE_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from tests.building import (
    time_at,
    make_df,
    write_landing_file,
    make_message,
    observation,
    poll,
    make_record,
    make_response,
    collect_sorted_tuples,
)


def test_invalid_values_are_quarantined_once_per_measure(spark, tmp_path):
    rows = [
        observation(1, temp_c=math.nan, humidity=255.0),
        observation(2, time_at(1), None),
        observation(3, time_at(2), 60.0),
    ]
    corrected_rows = [observation(4, time_at(3), -999.0), observation(5, time_at(3))]
    lake_path = write_landing_file(
        tmp_path / "lake", [*rows, *corrected_rows], OBSERVATION_SCHEMA
    )
    quarantine_path = str(tmp_path / "quarantine")

    profile_df = quality.check_quality(spark, lake_path, quarantine_path).filter(
        "measure = 'temp_c'"
    )
    assert collect_sorted_tuples(profile_df.drop("source", "obs_date", "measure")) == [
        (2, 1, 1, 20.0, 60.0)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "seq", "measure"
    ) == [(1, "humidity"), (1, "temp_c")]


def test_stuck_feed_detection_ignores_missing_values(spark):
    temperatures = {
        20: 9.0,
        22: 9.0,
        23: math.nan,
        24: None,
        25: 9.0,
        26: 9.0,
        27: 8.0,
        28: 8.0,
        29: 8.0,
        30: 8.0,
    }
    readings_df = make_df(
        spark,
        [observation(hour, time_at(hour), temp) for hour, temp in temperatures.items()],
        OBSERVATION_SCHEMA,
    )
    assert collect_sorted_tuples(
        quality.find_stuck_feeds(readings_df), "first_time", "last_time", "readings"
    ) == [(time_at(20), time_at(26), 4)]


def test_spike_requires_both_neighbours_within_two_hours(spark):
    temperatures = {22: 12.1, 24: 20.1, 25: 12.1, 26: 30.0, 29: 10.0}
    readings_df = make_df(
        spark,
        [observation(hour, time_at(hour), temp) for hour, temp in temperatures.items()],
        OBSERVATION_SCHEMA,
    )
    assert collect_sorted_tuples(quality.find_spikes(readings_df), "obs_time_utc") == [
        (time_at(24),),
        (time_at(25),),
    ]


def test_three_consecutive_failures_are_an_outage_regardless_of_time_gaps(spark):
    statuses = [500, 500, 200, None, 203, 404, 200, 429, 429, 429]
    rows = [
        make_response(
            response_id, None, status=status, ingest_ts=time_at(5 * response_id)
        )
        for response_id, status in enumerate(statuses)
    ]
    outages_df = calls.find_outages(make_df(spark, rows * 2, RESPONSE_SCHEMA))
    assert collect_sorted_tuples(
        outages_df, "first_response_id", "failures", "recovered_at"
    ) == [(3, 3, time_at(30)), (7, 3, None)]


def test_alias_grouping_is_transitive_and_symmetric(spark):
    name_pairs = [
        ("d", "b"),
        ("c", "b"),
        ("c", "Z"),
        ("alone", "alone"),
        ("nameless", None),
    ]
    polls = [
        poll(seq, make_record(city=returned), city=requested)
        for seq, (requested, returned) in enumerate(name_pairs)
    ]
    groups_df = aliases.group_aliases(make_df(spark, polls, POLL_SCHEMA))
    assert collect_sorted_tuples(groups_df) == [
        ("Z", "Z", 4),
        ("alone", "alone", 1),
        ("b", "Z", 4),
        ("c", "Z", 4),
        ("d", "Z", 4),
    ]


def test_json_path_is_counted_once_per_response(spark):
    bodies = ['{"a": [[1, 2], {"B": null}]}', '{"a": true}', "[1]", '{"a": NaN}']
    responses_df = make_df(
        spark,
        [make_response(response_id, body) for response_id, body in enumerate(bodies)]
        * 2,
        RESPONSE_SCHEMA,
    )
    assert collect_sorted_tuples(
        payload_shapes.discover_paths(responses_df),
        "json_path",
        "json_type",
        "responses",
    ) == [
        ("a", "array", 1),
        ("a", "boolean", 1),
        ("a[]", "array", 1),
        ("a[]", "object", 1),
        ("a[].B", "null", 1),
        ("a[][]", "number", 1),
    ]


def test_detects_feed_parsed_in_wrong_time_zone(spark):
    correct_rows = [observation(hour, time_at(hour)) for hour in range(20)] + [
        observation(99, time_at(-50), ingest_ts=time_at(1))
    ]
    shifted_rows = [
        observation(hour, time_at(hour + 2), city="Bel", ingest_ts=time_at(hour, 5))
        for hour in range(20)
    ]
    offsets_df = coverage.find_clock_offsets(
        make_df(spark, correct_rows + shifted_rows, OBSERVATION_SCHEMA)
    )
    assert collect_sorted_tuples(
        offsets_df, "city", "hours_ahead", "offset_readings"
    ) == [("Bel", 2, 20)]


def test_audit_distinguishes_redelivered_resent_and_missing_records(spark):
    records = [
        make_message(10, time_at(1)),
        make_message(10, time_at(1)),
        make_message(11, time_at(1)),
        make_message(15, time_at(2)),
    ]
    audit_df = deliveries.audit_partitions(make_df(spark, records, TOPIC_RECORD_SCHEMA))
    assert collect_sorted_tuples(
        audit_df, "records", "redelivered", "resent", "missing_offsets"
    ) == [(3, 1, 1, 3)]


def test_resends_count_in_receiving_partition_and_exclude_invalid_payloads(spark):
    records = [
        make_message(7, time_at(1)) | {"partition_no": 1},
        make_message(1, time_at(1), appended=time_at(2)),
    ]
    records += [
        make_message(offset, time_at(3)) | {"payload": "{}", "partition_no": 1}
        for offset in (8, 9)
    ]
    audit_df = deliveries.audit_partitions(make_df(spark, records, TOPIC_RECORD_SCHEMA))
    assert collect_sorted_tuples(audit_df, "partition_no", "records", "resent") == [
        (0, 1, 1),
        (1, 3, 0),
    ]


def test_path_discovery_handles_deep_nesting_and_arbitrary_keys(spark):
    body = (
        '{"1h \\":[": "7\\": [", "\\u1ed3": -1e5, "a": '
        + "[" * 1100
        + "{}"
        + "]" * 1100
        + ', "": {"": false}}'
    )
    paths_df = payload_shapes.discover_paths(
        make_df(spark, [make_response(1, body)], RESPONSE_SCHEMA)
    )
    actual = collect_sorted_tuples(paths_df, "json_path", "json_type")
    nested_paths = [
        ("a" + "[]" * depth, "array" if depth < 1100 else "object")
        for depth in range(1101)
    ]
    assert actual == [
        ("", "object"),
        (".", "boolean"),
        ('1h ":[', "string"),
        *nested_paths,
        ("ồ", "number"),
    ]
