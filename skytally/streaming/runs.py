"""Streaming query lifecycle: startup, triggers and graceful shutdown."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SEC = 0.2


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    With `once`, the job processes all available data and stops; otherwise it triggers a micro-batch
    every `interval_sec`, or at the job's default interval. `source_options` are passed to the reader,
    for example `maxFilesPerTrigger` or `maxOffsetsPerTrigger` to limit the batch size.
    """

    checkpoint: str
    once: bool = False
    interval_sec: int | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, writer: DataStreamWriter, default_interval_sec: int = 10
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.once:
            return writer.trigger(availableNow=True).start()
        interval_sec = (
            default_interval_sec if self.interval_sec is None else self.interval_sec
        )
        return writer.trigger(processingTime=f"{interval_sec} seconds").start()


def run_until(query: StreamingQuery, stop_requested: Callable[[], bool]) -> None:
    """Wait for the query to terminate, raising its error if it fails. On request, stop it after the current batch."""
    while not query.awaitTermination(_POLL_SEC):
        if stop_requested():
            _await_batch_end(query)
            query.stop()


def _await_batch_end(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress.timestamp if progress else None

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SEC):
            return


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a unique batch key that is stable across replays. Must be called inside `foreachBatch`."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    ).replace("-", "")
    return f"{query_id}_{batch_id}"
