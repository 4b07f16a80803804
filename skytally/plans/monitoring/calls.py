"""Monitor provider availability and the completeness of collector polling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import (
    HOUR,
    SECOND,
    floor_div,
    hour_number,
    hour_start,
    to_micros,
    micros_between,
)
from skytally.operators.sequences import (
    collapse_runs,
    even_slices,
    time_slices,
    with_previous_time,
)
from skytally.plans.collection.payloads import is_successful
from skytally.plans.collection.requests import DEFAULT_INTERVAL_SEC, explode_city_lists

_OUTCOMES = (
    "ok",
    "no_answer",
    "not_found",
    "rate_limited",
    "server_errors",
    "other_status",
)


def compute_hourly_availability(polls: DataFrame) -> DataFrame:
    """Compute call counts by outcome and the success rate per source and UTC hour."""
    status = F.col("status")
    outcome = (
        F.when(is_successful(), "ok")
        .when(status.isNull(), "no_answer")
        .when(status == 404, "not_found")
        .when(status == 429, "rate_limited")
        .when(status.between(500, 599), "server_errors")
        .otherwise("other_status")
    )
    return (
        polls.select(
            "seq",
            "source",
            hour_start(hour_number("ingest_ts")).alias("hour_start"),
            "status",
        )
        .distinct()
        .groupBy("source", "hour_start")
        .agg(
            F.count("*").alias("calls"),
            *[F.count_if(outcome == name).alias(name) for name in _OUTCOMES],
        )
        .withColumn("success_rate", F.col("ok") / F.col("calls"))
    )


def find_outages(responses: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find runs of consecutive failed calls per source and city, with their recovery times."""
    key_cols = ["city", "source"]
    order_cols = ["ingest_ts", "response_id"]
    calls = responses.select(
        *key_cols, *order_cols, (~is_successful()).alias("failed")
    ).distinct()
    runs = collapse_runs(
        even_slices(calls, key_cols, order_cols),
        key_cols,
        order_cols,
        ["failed"],
        fewest_rows=min_failures,
    )
    return runs.filter("failed").select(
        "source",
        "city",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.ingest_ts").alias("started_at"),
        F.col("last.ingest_ts").alias("last_failed_at"),
        F.col("length").alias("failures"),
        F.col("next.ingest_ts").alias("recovered_at"),
    )


def check_cycles(
    cycles: DataFrame, runs: DataFrame, providers: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return each cycle's expected, landed and missing call counts, and its start delay beyond the poll interval.

    Missing calls are expected calls minus matching landed calls, which avoids exploding city lists per cycle.
    """
    expected_per_city = (
        explode_city_lists(runs)
        .groupBy("run_id", "city")
        .agg(F.count("*").alias("due"))
    )
    list_lengths = expected_per_city.groupBy("run_id").agg(
        F.sum("due").alias("entries")
    )
    matched_count = F.when(
        F.col("is_provider") & F.col("due").isNotNull(), F.least("due", "landed")
    )
    call_counts = (
        polls.groupBy("cycle_id", "source", "city")
        .agg(F.count_distinct("seq").alias("landed"))
        .join(cycles.select("cycle_id", "run_id"), "cycle_id")
        .join(expected_per_city, ["run_id", "city"], "left")
        .join(
            providers.select("source", F.lit(True).alias("is_provider")),
            "source",
            "left",
        )
        .groupBy("cycle_id")
        .agg(F.sum("landed").alias("landed"), F.sum(matched_count).alias("wanted"))
    )
    seconds_since_previous = floor_div(
        micros_between("previous_time", "started_at"), to_micros(SECOND)
    )
    return (
        with_previous_time(
            time_slices(cycles, "started_at", HOUR),
            ["run_id"],
            ["started_at", "cycle_id"],
        )
        .join(
            runs.select("run_id", "interval_sec").join(list_lengths, "run_id", "left"),
            "run_id",
        )
        .join(call_counts, "cycle_id", "left")
        .fillna(
            {
                "entries": 0,
                "landed": 0,
                "wanted": 0,
                "interval_sec": DEFAULT_INTERVAL_SEC,
            }
        )
        .withColumn("expected", F.col("entries") * providers.agg(F.count("*")).scalar())
        .select(
            "cycle_id",
            "run_id",
            "expected",
            "landed",
            (F.col("expected") - F.col("wanted")).alias("missing"),
            (seconds_since_previous - F.col("interval_sec")).alias("delay_seconds"),
        )
    )
