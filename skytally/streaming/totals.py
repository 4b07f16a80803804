"""Running aggregates of messages per city and event-time slice.

A watermark would drop messages from a lagging topic partition, so the aggregates are stored in a table
rather than Spark's state store. Each batch reads only the hourly partitions that it updates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from skytally.functions.measures import null_if_out_of_range
from skytally.functions.times import to_micros, period_number
from skytally.schemas import DOUBLE, INSTANT, LONG, TEXT, schema_of
from skytally.session import cached
from skytally.storage.records import RecordTable
from skytally.storage.tables import KeyedTable, by_hour
from skytally.streaming.runs import StreamRun, batch_name

_KEY = ("slice_start", "city")
_SEEN_OFFSETS_SCHEMA = schema_of(partition_no=LONG, log_offset=LONG, event_time=INSTANT)


class AggregateSpec(NamedTuple):
    """An aggregate expression over messages, its data type, and the function that merges partial results."""

    of_messages: Column
    kind: DataType
    merge: Callable[[str], Column] = F.sum


def build_mean_aggregates() -> dict[str, AggregateSpec]:
    """Build sum and count aggregates for in-range temperature and humidity values."""
    aggregates = {}
    for name, value in {
        "temperature": null_if_out_of_range("temp_c", "temperature"),
        "humidity": null_if_out_of_range("humidity"),
    }.items():
        aggregates |= {
            f"{name}_sum": AggregateSpec(F.sum(value), DOUBLE),
            f"{name}_count": AggregateSpec(F.count(value), LONG),
        }
    return aggregates


def mean_from_aggregates(name: str) -> Column:
    """Compute a mean from the sum and count columns defined by `build_mean_aggregates`."""
    return F.try_divide(f"{name}_sum", f"{name}_count").alias(f"mean_{name}")


class RunningAggregates:
    """A table of the `messages` count and other aggregates per `city` and `slice_start`. Slices must divide an hour.

    Each row records the last batch merged into it, so that replayed batches can be detected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slice_length: timedelta,
        aggregates: Mapping[str, AggregateSpec],
    ):
        self._totals = {"messages": AggregateSpec(F.count("*"), LONG), **aggregates}
        self._slice_start = F.timestamp_micros(
            period_number("event_time", slice_length) * to_micros(slice_length)
        )
        data_types = {name: spec.kind for name, spec in self._totals.items()}
        schema = schema_of(
            city=TEXT, slice_start=INSTANT, **data_types, last_batch=TEXT
        )
        self.table = KeyedTable(
            spark, path, schema, by_hour("slice_start"), _KEY, version=["messages"]
        )

    def merged(self) -> list[Column]:
        """Return the expressions that merge partial aggregates."""
        return [spec.merge(name).alias(name) for name, spec in self._totals.items()]

    def add(
        self, messages: DataFrame, batch_key: str, partitions: list[str] | None = None
    ) -> None:
        """Merge a batch into the aggregates unless it was the last one merged. Without `partitions`, it is read twice."""
        sliced_df = messages.withColumn("slice_start", self._slice_start)
        partitions = (
            self.table.folders_of(sliced_df) if partitions is None else partitions
        )
        aggregated_df = sliced_df.groupBy(*_KEY).agg(
            *[spec.of_messages.alias(name) for name, spec in self._totals.items()]
        )
        if self.table.stored_folders().intersection(partitions):
            needs_upsert = (F.count("*") > F.count("last_batch")) & ~F.max(
                "last_batch"
            ).eqNullSafe(batch_key)
            combined_df = self.table.read(partitions).unionByName(
                aggregated_df, allowMissingColumns=True
            )
            aggregated_df = (
                combined_df.groupBy(*_KEY)
                .agg(*self.merged(), needs_upsert.alias("is_due"))
                .filter("is_due")
            )
        self.table.upsert(
            aggregated_df.withColumn("last_batch", F.lit(batch_key)), folders=partitions
        )


def start_aggregation_stream(
    messages: DataFrame,
    aggregates: RunningAggregates,
    seen_offsets_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Aggregate each streamed message exactly once, using a table of seen offsets to deduplicate redeliveries."""
    seen_offsets = RecordTable(
        aggregates.table.spark,
        seen_offsets_path,
        _SEEN_OFFSETS_SCHEMA,
        by_hour("event_time"),
        ["log_offset"],
        ["partition_no"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            partitions, _, unseen_df = seen_offsets.compare(batch_df)
            if partitions:
                # Write the aggregates first: after a crash between the two writes, `last_batch` identifies the replay.
                aggregates.add(unseen_df, batch_name(batch_df, batch_id), partitions)
                seen_offsets.append(unseen_df)

    return run.start(messages.writeStream.foreachBatch(write_batch))
