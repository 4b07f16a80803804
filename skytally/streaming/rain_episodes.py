"""Sessionize each city's rain messages into episodes.

Rain messages in the same 30-minute bucket always belong to one episode. The stream therefore keeps one
aggregate row per city and bucket, which messages can update in any order. Rows are merged into episodes on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import mentions_rain
from skytally.functions.times import MINUTE, to_micros, micros_between
from skytally.schemas import INSTANT
from skytally.streaming.records import (
    MESSAGE_ID_COLUMNS,
    subscribe_to_messages,
    parse_on_time_messages,
)
from skytally.streaming.runs import StreamRun
from skytally.streaming.totals import (
    RunningAggregates,
    AggregateSpec,
    start_aggregation_stream,
)

EPISODE_GAP = 30 * MINUTE


def _open_rain_aggregates(spark: SparkSession, root: str) -> RunningAggregates:
    aggregate_specs = {
        "first_time": AggregateSpec(F.min("event_time"), INSTANT, F.min),
        "last_time": AggregateSpec(F.max("event_time"), INSTANT, F.max),
    }
    return RunningAggregates(spark, f"{root}/showers", EPISODE_GAP, aggregate_specs)


def start_rain_episodes(
    spark: SparkSession, records: str, episodes_root: str, run: StreamRun
) -> StreamingQuery:
    """Aggregate each city's rain messages as they arrive. Non-rain messages do not end an episode."""
    rain_df = parse_on_time_messages(subscribe_to_messages(spark, records, run)).filter(
        mentions_rain("weather")
    )
    rain_df = rain_df.select(*MESSAGE_ID_COLUMNS, "city", "event_time")
    return start_aggregation_stream(
        rain_df,
        _open_rain_aggregates(spark, episodes_root),
        f"{episodes_root}/seen",
        run,
    )


def read_rain_episodes(spark: SparkSession, episodes_root: str) -> DataFrame:
    """Return each city's episodes of rain messages with gaps of at most 30 minutes, including ongoing ones."""
    aggregates = _open_rain_aggregates(spark, episodes_root)
    city_window = Window.partitionBy("city").orderBy("first_time")
    gap_micros = micros_between(F.lag("last_time").over(city_window), "first_time")
    return (
        aggregates.table.read()
        .withColumn("after_break", gap_micros > to_micros(EPISODE_GAP))
        .withColumn("episode", F.count_if("after_break").over(city_window))
        .groupBy("city", "episode")
        .agg(*aggregates.merged())
        .select("city", "first_time", "last_time", "messages")
    )
