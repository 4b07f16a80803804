"""Append-only tables that deduplicate records on write."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.storage.tables import PartitionedTable, PartitionSpec


class BatchComparison(NamedTuple):
    """A batch's partitions (`folders`), stored records in its offset ranges (`nearby`) and new records (`unseen`)."""

    folders: list[str]
    nearby: DataFrame
    unseen: DataFrame


class RecordTable(PartitionedTable):
    """An append-only table that stores each record once, even with duplicate or late deliveries.

    Records are keyed by `log`, such as a topic partition, and `position` within it, whose first column is an
    increasing offset. Each batch is deduplicated against the stored records in the offset range that it covers
    per partition and log, so there is no growing state store and no watermark to drop late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        layout: PartitionSpec,
        position_columns: Sequence[str],
        log_columns: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, layout)
        self.position = list(position_columns)
        self.log = list(log_columns)

    def compare(self, df: DataFrame) -> BatchComparison:
        """Compare a batch with the table. `df` is read once now, and again when the new records are evaluated."""
        offset = F.col(self.position[0])
        partition = self.layout.value.alias("folder")
        # Safe to collect: one row per partition and log, regardless of batch size.
        bounds = (
            df.groupBy(partition, *self.log)
            .agg(F.min(offset).alias("low"), F.max(offset).alias("high"))
            .toArrow()
        )
        partitions = sorted(set(bounds["folder"].to_pylist()))
        existing_records = self.read(partitions)
        new_records = df.distinct()
        if self._held(partitions):
            existing_records = (
                existing_records.filter(
                    offset.between(
                        pc.min(bounds["low"]).as_py(), pc.max(bounds["high"]).as_py()
                    )
                )
                .select(partition, *self.log, *self.position)
                .join(
                    F.broadcast(self.spark.createDataFrame(bounds)),
                    ["folder", *self.log],
                )
                .filter(offset.between(F.col("low"), F.col("high")))
            )
            new_records = new_records.join(
                existing_records, [*self.log, *self.position], "left_anti"
            )
        return BatchComparison(partitions, existing_records, new_records)

    def add_new(self, df: DataFrame) -> list[str]:
        """Append the records not yet stored, and return all partitions the batch covers. `df` is read twice."""
        partitions, _, new_records = self.compare(df.select(*self.schema.names))
        if partitions:
            self.append(new_records)
        return partitions
