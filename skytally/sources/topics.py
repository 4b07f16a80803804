"""Message topics backed by a Kafka cluster (`kafka://host:9092`) or a directory of JSON Lines files.

Both backends publish `(topic, value)` rows as unkeyed UTF-8 messages and deliver `(topic, payload)`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.schemas import TEXT, TOPIC_RECORD_SCHEMA, schema_of
from skytally.sources.tables import empty_table, stream_table
from skytally.storage.files import Folder

KAFKA_SCHEME = "kafka://"

_LINE_SCHEMA = schema_of(value=TEXT, topic=TEXT)
_STREAMED, _PUBLISHED = "streamed", "published"


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka backend. Requires Spark's Kafka connector. Delivery is at-least-once: task retries resend messages.

    `address` lists the brokers and any client settings, as in `host:9093?security.protocol=SSL`.
    """

    address: str

    @property
    def connection(self) -> dict[str, str]:
        """Connection options for the Kafka connector."""
        servers, _, settings = self.address.partition("?")
        return {
            f"kafka.{name}": value
            for name, value in [("bootstrap.servers", servers), *parse_qsl(settings)]
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch, blocking until the brokers have acknowledged every message."""
        messages.select("topic", "value").write.format("kafka").options(
            **self.connection
        ).save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes to Kafka."""
        return (
            messages.select("topic", "value")
            .writeStream.format("kafka")
            .options(**self.connection)
        )

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], options: Mapping[str, str]
    ) -> DataFrame:
        """Stream topic records, starting from the earliest offsets by default."""
        settings = {
            **self.connection,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **options,
        }
        return to_topic_records(
            spark.readStream.format("kafka").options(**settings).load()
        )


@dataclass(frozen=True)
class FileTopics:
    """File backend with one line per message, in `streamed/topic=T` and `published/topic=T`. Reads union both.

    The streaming sink's commit log gives exactly-once output but hides all other files in its directory.
    Batch writes therefore use a separate directory, and each root supports only one streaming writer.
    """

    root: str

    def publish(self, messages: DataFrame) -> None:
        """Append a batch, blocking until it is fully committed."""
        messages.select("value", "topic").write.mode("append").partitionBy(
            "topic"
        ).text(f"{self.root}/{_PUBLISHED}")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the topic directories."""
        lines = messages.select("value", "topic")
        return (
            lines.writeStream.format("text")
            .partitionBy("topic")
            .option("path", f"{self.root}/{_STREAMED}")
        )

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], options: Mapping[str, str]
    ) -> DataFrame:
        """Stream the topics from the beginning."""
        # Parse the topic from the path: partition discovery runs at stream start, possibly before any files exist.
        topic = F.regexp_extract(
            "_metadata.file_path", "/topic=([^/]*)/[^/]*$", 1
        ).alias("topic")
        reader = spark.readStream.options(recursiveFileLookup="true", **options)
        streams = []
        for subdir in (_STREAMED, _PUBLISHED):
            Folder(spark, f"{self.root}/{subdir}").create()
            streams.append(reader.text(f"{self.root}/{subdir}").select("value", topic))
        return self._deliver(streams, topics)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages published to the topics so far."""
        subdirs = [
            subdir
            for subdir in (_STREAMED, _PUBLISHED)
            if Folder(spark, self.root).find(f"{subdir}/topic=*")
        ]
        dfs = [
            spark.read.schema(_LINE_SCHEMA).text(f"{self.root}/{subdir}")
            for subdir in subdirs
        ]
        return self._deliver(dfs or [empty_table(spark, _LINE_SCHEMA)], topics)

    @staticmethod
    def _deliver(dfs: Sequence[DataFrame], topics: Sequence[str]) -> DataFrame:
        lines = reduce(DataFrame.union, dfs)
        return lines.filter(F.col("topic").isin(*topics)).select(
            "topic", F.col("value").alias("payload")
        )


def open_topics(location: str) -> KafkaTopics | FileTopics:
    """Return the topic backend for a `kafka://` URI or a directory."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopics(location.removeprefix(KAFKA_SCHEME))
    return FileTopics(location)


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the topic record schema."""
    return kafka_df.selectExpr(
        "`offset` AS log_offset",
        "topic",
        "CAST(`partition` AS bigint) AS partition_no",
        "`timestamp` AS appended_at",
        "CAST(value AS string) AS payload",
    )


def stream_records(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    options: Mapping[str, str],
) -> DataFrame:
    """Stream records with their offsets, from `topics` at a `kafka://` URI or from an entire Parquet dump."""
    if location.startswith(KAFKA_SCHEME):
        return open_topics(location).subscribe(spark, topics, options)
    return stream_table(spark, location, TOPIC_RECORD_SCHEMA, options)
