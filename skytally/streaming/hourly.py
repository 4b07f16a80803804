"""Hourly weather aggregates per city, updated from the published messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import mentions_rain
from skytally.functions.times import HOUR
from skytally.schemas import LONG, MESSAGE_TOPIC
from skytally.session import cached
from skytally.sources.topics import open_topics
from skytally.streaming.records import parse_valid_messages
from skytally.streaming.runs import StreamRun, batch_name
from skytally.streaming.totals import (
    RunningAggregates,
    AggregateSpec,
    mean_from_aggregates,
    build_mean_aggregates,
)


def _open_hourly_aggregates(spark: SparkSession, table_path: str) -> RunningAggregates:
    rain_count = AggregateSpec(F.count_if(mentions_rain("weather")), LONG)
    return RunningAggregates(
        spark,
        table_path,
        HOUR,
        {"rain_messages": rain_count, **build_mean_aggregates()},
    )


def start_hourly_totals(
    spark: SparkSession, topics: str, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Consume the five-field message topic and update the hourly aggregates for each micro-batch."""
    aggregates = _open_hourly_aggregates(spark, table_path)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            aggregates.add(batch_df, batch_name(batch_df, batch_id))

    records_df = open_topics(topics).subscribe(
        spark, [MESSAGE_TOPIC], run.source_options
    )
    return run.start(
        parse_valid_messages(records_df).writeStream.foreachBatch(aggregate_batch)
    )


def read_hourly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the message count, rain message count, and mean temperature and humidity per city and hour."""
    hourly_df = (
        _open_hourly_aggregates(spark, table_path)
        .table.read()
        .withColumnRenamed("slice_start", "hour_start")
    )
    return hourly_df.select(
        "city",
        "hour_start",
        "messages",
        "rain_messages",
        mean_from_aggregates("temperature"),
        mean_from_aggregates("humidity"),
    )
