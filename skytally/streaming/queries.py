"""Streaming queries over a data directory.

Each runs a streaming job in a fresh workspace until all available input is processed, then returns
the job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.collection.messages import MESSAGE_FIELDS, parse_messages
from skytally.plans.forecasting.profiles import train_profile_model
from skytally.plans.ingestion.jobs import merge_observations
from skytally.schemas import MESSAGE_TOPIC, READING_VALUES, READING_VERSION
from skytally.session import new_workspace_path
from skytally.sources.tables import table_path
from skytally.sources.topics import FileTopics
from skytally.storage.lake import Lake
from skytally.storage.tables import open_observation_table
from skytally.streaming import (
    board,
    disagreement,
    heat_alerts,
    hourly,
    ingestion,
    publishing,
    rain_episodes,
    record_tables,
    windows,
)
from skytally.streaming.records import MESSAGE_ID_COLUMNS
from skytally.streaming.runs import StreamRun


def _create_one_time_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_workspace_path(spark, "checkpoint"), once=True)


def _ingest_into(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    polls_path = table_path(data_dir, "provider_polls")
    lake_root = new_workspace_path(spark, "lake")
    ingestion.start_ingestion(
        spark, polls_path, table, lake_root, _create_one_time_run(spark)
    ).awaitTermination()
    return open_observation_table(spark, table).read(), Lake(spark, lake_root).read()


def _publish_messages(spark: SparkSession, data_dir: str) -> str:
    responses_path = table_path(data_dir, "api_responses")
    topics_path = new_workspace_path(spark, "topics")
    publishing.start_publishing(
        spark, responses_path, topics_path, _create_one_time_run(spark)
    ).awaitTermination()
    return topics_path


def stream_dual_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed table built by streaming ingestion, with the lake's row count per key."""
    stored_df, lake_df = _ingest_into(
        spark, data_dir, new_workspace_path(spark, "observations")
    )
    readings_df = stored_df.select(
        "source", "city", "obs_time_utc", *READING_VALUES, *READING_VERSION
    )
    return ingestion.with_lake_row_count(readings_df, lake_df)


def stream_late_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into a copy of the keyed table and return the keys affected by late polls."""
    output_path = new_workspace_path(spark, "observations")
    merge_observations(spark, table_path(data_dir, "observation_store"), output_path)
    return ingestion.find_late_keys(*_ingest_into(spark, data_dir, output_path))


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming publisher and read its messages back from the topic."""
    published_df = parse_messages(
        FileTopics(_publish_messages(spark, data_dir)).read(spark, [MESSAGE_TOPIC])
    )
    return published_df.select(
        "topic", *MESSAGE_FIELDS, F.col("payload").alias("value")
    )


def stream_collect_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish responses to the topic, consume them and return the hourly weather aggregates."""
    output_path = new_workspace_path(spark, "hourly")
    hourly.start_hourly_totals(
        spark,
        _publish_messages(spark, data_dir),
        output_path,
        _create_one_time_run(spark),
    ).awaitTermination()
    return hourly.read_hourly_totals(spark, output_path)


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records from both topics as a typed table."""
    records_path = table_path(data_dir, "topic_records")
    output_path = new_workspace_path(spark, "archive")
    dead_letter_path = new_workspace_path(spark, "dead-letters")
    record_tables.start_archiving(
        spark, records_path, output_path, dead_letter_path, _create_one_time_run(spark)
    ).awaitTermination()
    return record_tables.open_archive_table(spark, output_path).read()


def stream_window_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather statistics per city over one-hour windows sliding every 15 minutes."""
    records_path = table_path(data_dir, "topic_records")
    output_root = new_workspace_path(spark, "windows")
    windows.start_windows(
        spark, records_path, output_root, _create_one_time_run(spark)
    ).awaitTermination()
    return windows.read_windows(spark, output_root)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each city."""
    records_path = table_path(data_dir, "topic_records")
    output_path = new_workspace_path(spark, "board")
    board.start_board(
        spark, records_path, output_path, _create_one_time_run(spark)
    ).awaitTermination()
    return board.open_board_table(spark, output_path).read().drop(*MESSAGE_ID_COLUMNS)


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all heat alerts, including open ones."""
    records_path = table_path(data_dir, "topic_records")
    output_root = new_workspace_path(spark, "heat-alerts")
    heat_alerts.start_heat_alerts(
        spark, records_path, output_root, _create_one_time_run(spark)
    ).awaitTermination()
    return heat_alerts.read_heat_alerts(spark, output_root)


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rain episodes, including ongoing ones."""
    records_path = table_path(data_dir, "topic_records")
    output_root = new_workspace_path(spark, "rain-episodes")
    rain_episodes.start_rain_episodes(
        spark, records_path, output_root, _create_one_time_run(spark)
    ).awaitTermination()
    return rain_episodes.read_rain_episodes(spark, output_root)


def stream_provider_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of polls in which the providers differ by two degrees or more."""
    polls_path = table_path(data_dir, "provider_polls")
    output_root = new_workspace_path(spark, "disagreements")
    disagreement.start_disagreement_watch(
        spark, polls_path, output_root, _create_one_time_run(spark)
    ).awaitTermination()
    return disagreement.read_disagreements(spark, output_root)


def stream_unusual_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed temperatures outside the lake's historical range for their city and hour of day."""
    records_path = table_path(data_dir, "topic_records")
    lake_path = table_path(data_dir, "observation_lake")
    output_path = new_workspace_path(spark, "unusual")
    record_tables.start_unusual_watch(
        spark, records_path, lake_path, output_path, _create_one_time_run(spark)
    ).awaitTermination()
    return record_tables.open_anomaly_table(spark, output_path).read()


def stream_forecast_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-hour-ahead forecast for each streamed message, using a model trained on the lake."""
    model_path = new_workspace_path(spark, "profile-model")
    output_path = new_workspace_path(spark, "forecasts")
    train_profile_model(spark, table_path(data_dir, "observation_lake"), model_path)
    records_path = table_path(data_dir, "topic_records")
    record_tables.start_forecasting(
        spark, records_path, model_path, output_path, _create_one_time_run(spark)
    ).awaitTermination()
    return record_tables.open_forecast_table(spark, output_path).read()
