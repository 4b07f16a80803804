"""Compare generic operators with brute-force results on skewed random data (at least a third of rows share a key)."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skytally.functions.times import DAY, HOUR, MINUTE
from skytally.operators import sequences
from skytally.operators.components import connected_components
from skytally.operators.joins import LookupTable, null_safe_left_join
from skytally.operators.latest import keep_latest
from skytally.operators.quantiles import exact_percentiles
from skytally.session import overridden
from tests.building import time_at, make_df, collect_sorted_tuples

SERIES_SCHEMA = "key string, time timestamp, id long, state int, level double"
KEY_AND_ORDER_COLUMNS = (["key"], ["time", "id"])


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return rows sorted by key, time and id, including tied timestamps, null states and a null key."""
    rng = random.Random(1)
    rows = [
        (
            key,
            time_at(minutes=rng.randrange(600)),
            row_id,
            rng.choice([0, 0, 0, 1, None]),
            rng.random(),
        )
        for row_id, key in enumerate(rng.choices(["hot", "hot", "a", "b", None], k=800))
    ]
    return sorted(rows, key=lambda row: (str(row[0]), row[1], row[2]))


@pytest.fixture(
    params=[MINUTE, HOUR, 30 * DAY, None],
    ids=["minutes", "hours", "months", "even parts"],
)
def sliced(request, spark, series):
    df = make_df(spark, series, SERIES_SCHEMA)
    if request.param:
        return sequences.time_slices(df, "time", request.param)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return sequences.even_slices(df, *KEY_AND_ORDER_COLUMNS)


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in itertools.groupby(rows, key=lambda row: row[0])]


def test_keep_latest_returns_entire_latest_row_per_key(spark, series):
    latest_df = keep_latest(
        make_df(spark, series * 2, SERIES_SCHEMA), ["key"], ["time", "id"]
    )
    assert sorted(collect_sorted_tuples(latest_df), key=str) == sorted(
        (rows[-1] for rows in group_by_key(series)), key=str
    )


@pytest.mark.parametrize("fewest_rows", [1, 3])
def test_collapse_runs_is_independent_of_slicing(series, sliced, fewest_rows):
    expected = []
    for rows in group_by_key(series):
        runs = [list(run) for _, run in itertools.groupby(rows, key=lambda row: row[3])]
        for run, next_run in zip(runs, [*runs[1:], None], strict=True):
            boundary_ids = (run[0][2], run[-1][2], next_run and next_run[0][2])
            expected.append(
                (*boundary_ids, run[0][3], len(run), max(row[4] for row in run))
            )
    runs = sequences.collapse_runs(
        sliced, *KEY_AND_ORDER_COLUMNS, ["state"], ["level"], fewest_rows
    )
    actual_df = runs.selectExpr(
        "first.id AS a", "last.id AS b", "next.id AS c", "state", "length", "level"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        run for run in expected if run[4] >= fewest_rows
    )


def test_positions_and_previous_times_span_slice_boundaries(series, sliced):
    indexed_rows = [
        (row, index, rows)
        for rows in group_by_key(series)
        for index, row in enumerate(rows)
    ]
    expected_positions = sorted((row[2], index + 1) for row, index, _ in indexed_rows)
    assert (
        collect_sorted_tuples(
            sequences.with_position(sliced, *KEY_AND_ORDER_COLUMNS), "id", "position"
        )
        == expected_positions
    )
    expected_previous_times = sorted(
        (row[2], rows[index - 1][1] if index else None)
        for row, index, rows in indexed_rows
    )
    assert (
        collect_sorted_tuples(
            sequences.with_previous_time(sliced, *KEY_AND_ORDER_COLUMNS),
            "id",
            "previous_time",
        )
        == expected_previous_times
    )


def test_even_slices_split_rows_with_identical_timestamps(spark):
    df = spark.range(100_000).selectExpr(
        "'hot' AS key", "timestamp_seconds(0) AS time", "id"
    )
    slice_sizes_df = (
        sequences.even_slices(df, *KEY_AND_ORDER_COLUMNS).groupBy("slice_no").count()
    )
    assert max(collect_sorted_tuples(slice_sizes_df, "count")) < (40_000,)


def test_overlapping_slices_include_all_rows_within_overlap(spark, series):
    sliced_df = sequences.overlapping_slices(
        make_df(spark, series, SERIES_SCHEMA), "time", HOUR, 10 * MINUTE
    )
    assignments = set(collect_sorted_tuples(sliced_df, "id", "slice_no"))
    primary_assignments = collect_sorted_tuples(
        sliced_df.filter("at_home"), "id", "time", "slice_no"
    )
    assert len(primary_assignments) == len(series)
    for _, time, slice_no in primary_assignments:
        assert all(
            (row[2], slice_no) in assignments
            for row in series
            if abs(row[1] - time) <= 10 * MINUTE
        )


def test_percentiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            int(rng.lognormvariate(10, 8)) % 2**62 * rng.choice([1, 1, -1])
            for _ in range(2001)
        ],
        "narrow": [10**12 + rng.randrange(50) for _ in range(1000)],
        "equal": [0] * 500,
        "single": [-3],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value long",
    )
    expected = [
        (
            key,
            *[
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in (50, 95)
            ],
        )
        for key, values in sorted(groups.items())
    ]
    assert (
        collect_sorted_tuples(
            exact_percentiles(df, ["key"], "value", {"p50": 50, "p95": 95})
        )
        == expected
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain_edges = [(node, node + 1) for node in range(-3000, 300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    edges_df = make_df(
        spark,
        [*chain_edges, *star_edges, *star_edges, (2001, 2000), (3000, 3000)],
        "a long, b long",
    )
    members = defaultdict(list)
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        members[component].append(node)
    assert list(members.values()) == [
        list(range(-3000, 301)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (10, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, series, limit, broadcast):
    lookup = LookupTable(
        make_df(spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, code int"),
        ["key"],
        limit,
    )
    joined_df = lookup.attach(make_df(spark, series, SERIES_SCHEMA))
    assert collect_sorted_tuples(joined_df, "id", "code") == sorted(
        (row[2], {"hot": 1, "a": 2}.get(row[0])) for row in series
    )
    assert (
        "broadcast" in joined_df._jdf.queryExecution().analyzed().toString()
    ) == broadcast


def test_null_safe_left_join_matches_null_keys(spark):
    left_df = make_df(spark, [("a",), ("b",), (None,)], "key string")
    right_df = left_df.filter("key IS DISTINCT FROM 'b'").withColumn(
        "found", F.lit(True)
    )
    assert collect_sorted_tuples(null_safe_left_join(left_df, right_df, ["key"])) == [
        (None, True),
        ("a", True),
        ("b", None),
    ]
