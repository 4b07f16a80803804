"""Compute the polling schedule for each collector run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import SECOND, floor_div, to_micros, micros_between
from skytally.operators.latest import keep_latest
from skytally.plans.collection.requests import DEFAULT_INTERVAL_SEC


def with_next_cycle(
    runs: DataFrame, cycles: DataFrame, polls: DataFrame, as_of: datetime
) -> DataFrame:
    """Add `due_at`, the start of each run's next cycle, and fill a null `interval_sec` with the default.

    A cycle ends at its last poll. The run then waits for the rest of its interval, in whole seconds and
    for at least one second. A run that is overdue or has never polled is due at `as_of`; missed cycles are
    not backfilled. Cycles and polls after `as_of` are ignored.
    """
    last_cycles = keep_latest(
        cycles.filter(F.col("started_at") <= as_of),
        ["run_id"],
        ["started_at", "cycle_id"],
    )
    last_polls = (
        polls.filter(F.col("ingest_ts") <= as_of)
        .groupBy("cycle_id")
        .agg(F.max("ingest_ts").alias("last_poll"))
    )
    ended_at = F.greatest("started_at", "last_poll")
    duration_sec = floor_div(micros_between("started_at", ended_at), to_micros(SECOND))
    delay_micros = F.greatest(
        F.col("interval_sec") - duration_sec, F.lit(1)
    ) * to_micros(SECOND)
    due_at = F.greatest(
        F.timestamp_micros(F.unix_micros(ended_at) + delay_micros), F.lit(as_of)
    )
    return (
        runs.fillna({"interval_sec": DEFAULT_INTERVAL_SEC})
        .join(last_cycles.join(last_polls, "cycle_id", "left"), "run_id", "left")
        .select(*runs.columns, due_at.alias("due_at"))
    )


def list_upcoming_cycles(scheduled_runs: DataFrame, end: datetime) -> DataFrame:
    """List each run's cycles before `end`, starting at `due_at` and repeating every interval (at least one second)."""
    step_micros = F.greatest("interval_sec", F.lit(1)).cast("long") * to_micros(SECOND)
    start_times = F.sequence(
        F.unix_micros("due_at"), F.unix_micros(F.lit(end)) - 1, step_micros
    )
    cycles = scheduled_runs.filter(F.col("due_at") < end).select(
        "run_id", "interval_sec", F.posexplode(start_times)
    )
    return cycles.selectExpr(
        "run_id",
        "pos + 1 AS cycle_no",
        "timestamp_micros(col) AS due_at",
        "interval_sec",
    )
