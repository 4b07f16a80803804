"""Join the two providers' streams to detect temperature disagreements for a city.

Both feeds are stored in a table instead of Spark's state store, so polls match regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions import documents as doc
from skytally.functions.measures import difference
from skytally.functions.times import (
    HOUR,
    MINUTE,
    hour_number,
    hour_start,
    periods_within,
)
from skytally.plans.ingestion.normalize import parse_successful_polls
from skytally.schemas import (
    DOUBLE,
    INSTANT,
    LONG,
    OPENWEATHERMAP,
    POLL_SCHEMA,
    TEXT,
    WEATHERAPI,
    schema_of,
)
from skytally.session import cached
from skytally.sources.tables import stream_table
from skytally.storage.records import RecordTable
from skytally.storage.tables import by_date, by_hour
from skytally.streaming.runs import StreamRun

PAIRING_WINDOW = 10 * MINUTE
TOLERANCE_C = 2.0

_FEED_SCHEMA = schema_of(
    seq=LONG, source=TEXT, cycle_id=LONG, city=TEXT, ingest_ts=INSTANT, temp_c=DOUBLE
)
_PAIR_SCHEMA = schema_of(
    weatherapi_seq=LONG,
    openweathermap_seq=LONG,
    cycle_id=LONG,
    city=TEXT,
    weatherapi_temp_c=DOUBLE,
    openweathermap_temp_c=DOUBLE,
    ingest_ts=INSTANT,
)


def _extract_temperature_feeds(polls_df: DataFrame) -> DataFrame:
    """Return both providers' successful polls that have a non-null temperature."""
    parsed_df = parse_successful_polls(
        polls_df.filter(F.col("source").isin(WEATHERAPI, OPENWEATHERMAP)),
        {"temp_c": doc.NUMBER},
    )
    return (
        parsed_df.withColumn("temp_c", F.col("record.temp_c"))
        .filter("temp_c IS NOT NULL")
        .select(*_FEED_SCHEMA.names)
    )


def find_disagreements(feeds_df: DataFrame) -> DataFrame:
    """Return pairs of distinct polls whose temperatures differ by at least `TOLERANCE_C`.

    Polls match on cycle and requested city, within `PAIRING_WINDOW`. The hour is part of the join key,
    so even a cycle that spans days only compares polls that are close in time.
    """

    def get_column_pair(column: str) -> tuple[Column, Column]:
        return F.col(f"{WEATHERAPI}.{column}"), F.col(f"{OPENWEATHERMAP}.{column}")

    left_df, right_df = (
        feeds_df.filter(F.col("source") == source)
        for source in (WEATHERAPI, OPENWEATHERMAP)
    )
    left_df = left_df.withColumn("hour_no", hour_number("ingest_ts"))
    right_df = right_df.withColumn("hour_no", _explode_hour_buckets())
    left_ts, right_ts = get_column_pair("ingest_ts")
    join_conditions = [
        *[
            left == right
            for left, right in map(get_column_pair, ("cycle_id", "city", "hour_no"))
        ],
        right_ts.between(
            left_ts - F.lit(PAIRING_WINDOW), left_ts + F.lit(PAIRING_WINDOW)
        ),
        F.abs(difference(*get_column_pair("temp_c"))) >= TOLERANCE_C,
    ]
    pairs_df = left_df.alias(WEATHERAPI).join(
        right_df.alias(OPENWEATHERMAP), join_conditions
    )
    columns = [
        *get_column_pair("seq"),
        f"{WEATHERAPI}.cycle_id",
        f"{WEATHERAPI}.city",
        *get_column_pair("temp_c"),
        left_ts,
    ]
    return pairs_df.select(*columns).toDF(*_PAIR_SCHEMA.names)


def _explode_hour_buckets() -> Column:
    return F.explode(periods_within("ingest_ts", HOUR, PAIRING_WINDOW))


def _open_pair_table(spark: SparkSession, root: str) -> RecordTable:
    return RecordTable(
        spark,
        f"{root}/pairs",
        _PAIR_SCHEMA,
        by_date("ingest_ts"),
        ["weatherapi_seq", "openweathermap_seq"],
    )


def start_disagreement_watch(
    spark: SparkSession, polls_path: str, watch_root: str, run: StreamRun
) -> StreamingQuery:
    """Append each provider disagreement to the `pairs` table as soon as both of its polls have been read."""
    feed_table = RecordTable(
        spark, f"{watch_root}/feeds", _FEED_SCHEMA, by_hour("ingest_ts"), ["seq"]
    )
    pair_table = _open_pair_table(spark, watch_root)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            if not feed_table.add_new(batch_df):
                return
            hours_df = batch_df.select(_explode_hour_buckets().alias("hour_no")).select(
                hour_start(F.col("hour_no"))
            )
            candidates_df = feed_table.read(
                feed_table.folders_of(hours_df.toDF("ingest_ts"))
            )
            batch_keys_df = batch_df.select("cycle_id", "city").distinct()
            with cached(
                find_disagreements(
                    candidates_df.join(
                        batch_keys_df, batch_keys_df.columns, "left_semi"
                    )
                )
            ) as pairs_df:
                pair_table.add_new(pairs_df)

    polls_df = stream_table(spark, polls_path, POLL_SCHEMA, run.source_options)
    return run.start(
        _extract_temperature_feeds(polls_df).writeStream.foreachBatch(process_batch)
    )


def read_disagreements(spark: SparkSession, watch_root: str) -> DataFrame:
    """Read the pairs of polls in which the providers differ by two degrees or more."""
    return _open_pair_table(spark, watch_root).read().drop("ingest_ts")
