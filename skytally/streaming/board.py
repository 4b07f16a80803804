"""A streaming job that maintains the board: a table of the latest message per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.latest import keep_latest
from skytally.schemas import DOUBLE, INSTANT, LONG, TEXT, schema_of
from skytally.session import cached
from skytally.storage.tables import KeyedTable, partition_by_hash
from skytally.streaming.records import (
    MESSAGE_ID_COLUMNS,
    subscribe_to_messages,
    parse_valid_messages,
)
from skytally.streaming.runs import StreamRun

_BOARD_SCHEMA = schema_of(
    city=TEXT,
    event_time=INSTANT,
    temperature=DOUBLE,
    humidity=DOUBLE,
    weather=TEXT,
    partition_no=LONG,
    log_offset=LONG,
)


def open_board_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the board, keyed by city and versioned by event time so late messages never overwrite newer ones."""
    return KeyedTable(
        spark,
        path,
        _BOARD_SCHEMA,
        partition_by_hash("city"),
        key=["city"],
        version=["event_time", *MESSAGE_ID_COLUMNS],
    )


def start_board(
    spark: SparkSession, records: str, table_path: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each micro-batch into the board table. The table is the job's only state, and keys never expire."""
    board_table = open_board_table(spark, table_path)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            keep_latest(batch_df, board_table.key, board_table.version)
        ) as latest_df:
            board_table.upsert(latest_df)

    return run.start(
        parse_valid_messages(
            subscribe_to_messages(spark, records, run)
        ).writeStream.foreachBatch(upsert_batch)
    )
