"""Tables with one row per topic record: the typed archive, temperature anomalies and live forecasts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import is_plausible
from skytally.functions.times import hour_number, hour_of_day
from skytally.operators.joins import LookupTable
from skytally.plans.analytics.readings import (
    latest_city_readings,
    filter_valid_temperatures,
)
from skytally.plans.forecasting.profiles import ProfileModel
from skytally.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    MESSAGE_TOPIC,
    RAW_TOPIC,
    TEXT,
    schema_of,
)
from skytally.session import cached, materialize, run_concurrently
from skytally.sources.topics import stream_records
from skytally.storage.lake import read_observations
from skytally.storage.records import RecordTable
from skytally.storage.tables import by_date
from skytally.streaming.records import (
    decode_records,
    subscribe_to_messages,
    parse_valid_messages,
)
from skytally.streaming.runs import StreamRun

_MESSAGE_FIELDS = {
    "partition_no": LONG,
    "log_offset": LONG,
    "city": TEXT,
    "event_time": INSTANT,
    "temperature": DOUBLE,
}


def open_archive_table(spark: SparkSession, path: str) -> RecordTable:
    """Open the table of valid records from both topics, partitioned by event date."""
    schema = schema_of(topic=TEXT, **_MESSAGE_FIELDS, humidity=DOUBLE, weather=TEXT)
    partitioning = by_date("event_time", "event_date")
    return RecordTable(
        spark, path, schema, partitioning, ["log_offset"], ["topic", "partition_no"]
    )


def open_dead_letter_table(spark: SparkSession, path: str) -> RecordTable:
    """Open the table of invalid records and their rejection reasons, partitioned by append date."""
    schema = schema_of(
        topic=TEXT,
        partition_no=LONG,
        log_offset=LONG,
        appended_at=INSTANT,
        payload=TEXT,
        reason=TEXT,
    )
    partitioning = by_date("appended_at", "append_date")
    return RecordTable(
        spark, path, schema, partitioning, ["log_offset"], ["topic", "partition_no"]
    )


def open_anomaly_table(spark: SparkSession, path: str) -> RecordTable:
    """Open the table of messages with a temperature outside their city's historical range."""
    schema = schema_of(
        **_MESSAGE_FIELDS, history_min=DOUBLE, history_max=DOUBLE, direction=TEXT
    )
    return RecordTable(
        spark,
        path,
        schema,
        by_date("event_time", "event_date"),
        ["log_offset"],
        ["partition_no"],
    )


def open_forecast_table(spark: SparkSession, path: str) -> RecordTable:
    """Open the table of messages and their three-hour-ahead forecasts."""
    schema = schema_of(**_MESSAGE_FIELDS, forecast_temperature=DOUBLE)
    return RecordTable(
        spark,
        path,
        schema,
        by_date("event_time", "event_date"),
        ["log_offset"],
        ["partition_no"],
    )


def start_archiving(
    spark: SparkSession,
    records: str,
    table_path: str,
    dead_letter_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Stream both topics into one typed table exactly once, routing invalid records to a dead-letter table."""
    archive = open_archive_table(spark, table_path)
    dead_letters = open_dead_letter_table(spark, dead_letter_path)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: archive.add_new(batch_df.filter(F.col("reason").isNull())),
                lambda: dead_letters.add_new(
                    batch_df.filter(F.col("reason").isNotNull())
                ),
            )

    decoded_df = decode_records(
        stream_records(spark, records, [MESSAGE_TOPIC, RAW_TOPIC], run.source_options)
    )
    pruned_df = decoded_df.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )
    return run.start(pruned_df.writeStream.foreachBatch(write_batch))


def compute_historical_extremes(readings: DataFrame, min_samples: int = 5) -> DataFrame:
    """Return the min and max temperature per city and UTC hour of day with at least `min_samples` valid readings."""
    return (
        filter_valid_temperatures(readings)
        .groupBy("city", hour_of_day(hour_number("obs_time_utc")).alias("hour_of_day"))
        .agg(
            F.min("temp_c").alias("history_min"),
            F.max("temp_c").alias("history_max"),
            F.count("*").alias("values"),
        )
        .filter(F.col("values") >= min_samples)
        .drop("values")
    )


def find_unusual(messages: DataFrame, history: LookupTable) -> DataFrame:
    """Return messages outside the historical temperature range for their city and hour, labeled 'high' or 'low'."""
    temperature = F.col("temperature")
    direction = F.when(temperature > F.col("history_max"), "high").when(
        temperature < F.col("history_min"), "low"
    )
    with_hour_df = messages.withColumn(
        "hour_of_day", hour_of_day(hour_number("event_time"))
    )
    joined_df = history.attach(with_hour_df, how="inner")
    return joined_df.withColumn("direction", direction).dropna(subset=["direction"])


def start_unusual_watch(
    spark: SparkSession,
    records: str,
    observations_path: str,
    table_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Detect live temperature anomalies per city and hour of day against a lake snapshot taken at startup."""
    readings = latest_city_readings(read_observations(spark, observations_path))
    history = LookupTable(
        materialize(compute_historical_extremes(readings)), ["city", "hour_of_day"]
    )
    return _start_enrichment_stream(
        records,
        partial(find_unusual, history=history),
        open_anomaly_table(spark, table_path),
        run,
    )


def start_forecasting(
    spark: SparkSession, records: str, model_root: str, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Add a three-hour-ahead temperature forecast to each live message using a saved profile model."""
    return _start_enrichment_stream(
        records,
        ProfileModel(spark, model_root).predict,
        open_forecast_table(spark, table_path),
        run,
    )


def _start_enrichment_stream(
    records: str,
    enrich: Callable[[DataFrame], DataFrame],
    table: RecordTable,
    run: StreamRun,
) -> StreamingQuery:
    def write_batch(messages: DataFrame, _: int) -> None:
        with cached(enrich(messages)) as enriched_df:
            table.add_new(enriched_df)

    messages = parse_valid_messages(subscribe_to_messages(table.spark, records, run))
    valid_df = messages.filter(is_plausible("temp_c", "temperature")).select(
        *_MESSAGE_FIELDS
    )
    return run.start(valid_df.writeStream.foreachBatch(write_batch))
