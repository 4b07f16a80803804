"""Live weather statistics per city over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import null_if_out_of_range
from skytally.functions.times import HOUR, MINUTE, to_micros
from skytally.schemas import DOUBLE
from skytally.streaming.records import (
    MESSAGE_ID_COLUMNS,
    subscribe_to_messages,
    parse_on_time_messages,
)
from skytally.streaming.runs import StreamRun
from skytally.streaming.totals import (
    RunningAggregates,
    AggregateSpec,
    mean_from_aggregates,
    build_mean_aggregates,
    start_aggregation_stream,
)

WINDOW_LENGTH = HOUR
SLIDE = 15 * MINUTE


def _open_slice_aggregates(spark: SparkSession, root: str) -> RunningAggregates:
    temperature = null_if_out_of_range("temp_c", "temperature")
    min_max_aggregates = {
        "min_temperature": AggregateSpec(F.min(temperature), DOUBLE, F.min),
        "max_temperature": AggregateSpec(F.max(temperature), DOUBLE, F.max),
    }
    return RunningAggregates(
        spark, f"{root}/quarters", SLIDE, build_mean_aggregates() | min_max_aggregates
    )


def start_windows(
    spark: SparkSession, records: str, windows_root: str, run: StreamRun
) -> StreamingQuery:
    """Maintain running aggregates per city and 15-minute slice. Each window spans four slices."""
    messages = parse_on_time_messages(subscribe_to_messages(spark, records, run))
    messages = messages.select(
        *MESSAGE_ID_COLUMNS, "city", "event_time", "temperature", "humidity"
    )
    return start_aggregation_stream(
        messages,
        _open_slice_aggregates(spark, windows_root),
        f"{windows_root}/seen",
        run,
    )


def read_windows(spark: SparkSession, windows_root: str) -> DataFrame:
    """Return per-city statistics over one-hour windows sliding every 15 minutes, including windows still open."""
    slice_aggregates = _open_slice_aggregates(spark, windows_root)
    start_micros = F.unix_micros("slice_start")
    slide_micros = to_micros(SLIDE)
    window_starts = F.array(
        *[
            F.timestamp_micros(start_micros - i * slide_micros)
            for i in range(WINDOW_LENGTH // SLIDE)
        ]
    )
    windows = (
        slice_aggregates.table.read()
        .withColumn("window_start", F.explode(window_starts))
        .groupBy("city", "window_start")
    )
    measures = [
        mean_from_aggregates("temperature"),
        "min_temperature",
        "max_temperature",
        mean_from_aggregates("humidity"),
    ]
    return windows.agg(*slice_aggregates.merged()).select(
        "city", "window_start", "messages", *measures
    )
