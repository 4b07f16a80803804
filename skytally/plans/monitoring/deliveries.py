"""Audit topics for duplicate and missing messages. Producers send without keys or delivery confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.session import materialize
from skytally.streaming.records import decode_records


def audit_partitions(records: DataFrame) -> DataFrame:
    """Count the records, redeliveries, resends and missing offsets in each topic partition.

    `redelivered` counts duplicate deliveries of an offset, and `missing_offsets` the offsets absent from the
    partition's range. `resent` counts offsets whose payload already appeared in the topic, in any partition,
    since messages have no key. Only payloads with a city and a timestamp are compared, because identical
    malformed payloads are not necessarily the same message.
    """
    partition_cols = ["topic", "partition_no"]
    digest = F.when(F.col("reason").isNull(), F.unhex(F.sha2("payload", 256))).alias(
        "digest"
    )
    offsets = materialize(
        decode_records(records)
        .groupBy(*partition_cols, "log_offset", "appended_at", digest)
        .count()
    )
    first_sends = (
        offsets.filter("digest IS NOT NULL")
        .groupBy("topic", "digest")
        .agg(
            F.min(F.struct("appended_at", "partition_no"))["partition_no"].alias(
                "partition_no"
            )
        )
        .groupBy(*partition_cols)
        .agg(F.count("*").alias("first_sends"))
    )
    partition_stats = offsets.groupBy(*partition_cols).agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.count("*").alias("records"),
        F.sum("count").alias("deliveries"),
        F.count("digest").alias("sends"),
    )
    return partition_stats.join(first_sends, partition_cols, "left").selectExpr(
        *partition_cols,
        "first_offset",
        "last_offset",
        "records",
        "deliveries - records AS redelivered",
        "sends - zeroifnull(first_sends) AS resent",
        "last_offset - first_offset + 1 - records AS missing_offsets",
    )
