"""Snapshots of each city's latest payload, as a table and as one JSON object per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.names import city_slug, to_path_segment, snapshot_key
from skytally.operators.latest import keep_latest
from skytally.plans.collection.payloads import decode_conditions
from skytally.schemas import INSTANT, INT, LONG, TEXT, schema_of
from skytally.session import cached, run_concurrently
from skytally.storage.objects import put_documents, read_stored_document
from skytally.storage.records import RecordTable
from skytally.storage.tables import KeyedTable, by_date, partition_by_hash

SNAPSHOT_SCHEMA = schema_of(
    city_slug=TEXT,
    object_key=TEXT,
    city=TEXT,
    response_id=LONG,
    ingest_ts=INSTANT,
    stored_key=TEXT,
)
FAILURE_SCHEMA = schema_of(
    response_id=LONG,
    ingest_ts=INSTANT,
    city=TEXT,
    state=TEXT,
    status=INT,
    error=TEXT,
    document=TEXT,
)

FETCH_ORDER = ("ingest_ts", "response_id")

_STATES_WITH_PAYLOAD = ("complete", "incomplete")


def _decode_fetches(responses: DataFrame) -> DataFrame:
    """Decode responses and add the snapshot columns. `city_slug` is null for responses without a payload."""
    return (
        decode_conditions(responses)
        .withColumn(
            "city_slug",
            F.when(F.col("state").isin(*_STATES_WITH_PAYLOAD), city_slug("city")),
        )
        .withColumns(
            {"object_key": snapshot_key("city_slug"), "document": F.col("body")}
        )
    )


def get_latest_fetches(responses: DataFrame) -> DataFrame:
    """Return the latest fetch with a payload for each city slug, regardless of observation time."""
    return keep_latest(
        _decode_fetches(responses).dropna(subset=["city_slug"]),
        ["city_slug"],
        FETCH_ORDER,
    )


def get_latest_conditions(responses: DataFrame) -> DataFrame:
    """Return the conditions from each city's latest payload if it is complete, with no fallback to older ones."""
    complete_fetches = get_latest_fetches(responses).filter(
        F.col("state") == "complete"
    )
    return complete_fetches.select(
        "city_slug", "city", "ingest_ts", "temperature", "humidity", "weather"
    )


def count_object_key_collisions(responses: DataFrame) -> DataFrame:
    """Return each requested city name's snapshot key and the number of spellings that collide on it."""
    return (
        responses.groupBy("city")
        .agg(F.count_distinct("response_id").alias("responses"))
        .select(
            "city", snapshot_key(city_slug("city")).alias("object_key"), "responses"
        )
        .withColumn("spellings", F.count("*").over(Window.partitionBy("object_key")))
    )


class SnapshotStore:
    """Storage for per-city snapshots under `root`.

    `weather_data/<slug>.json` holds each city's payload for non-Spark consumers. The `snapshot_index` table
    records which fetch it came from, so an older fetch can never overwrite it. Its `stored_key` is the
    object's actual path, which differs from `object_key` when a slug is too long for a file name or contains
    a separator or `%`. The `failed_fetches` table has one row per fetch that returned no payload.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.failures = RecordTable(
            spark,
            f"{root}/failed_fetches",
            FAILURE_SCHEMA,
            by_date("ingest_ts"),
            ["response_id"],
        )
        self.index = KeyedTable(
            spark,
            f"{root}/snapshot_index",
            SNAPSHOT_SCHEMA,
            partition_by_hash("city_slug"),
            ["city_slug"],
            FETCH_ORDER,
        )

    def update(self, responses: DataFrame) -> int:
        """Upsert newer payloads, leaving other objects unchanged, and return the number of failed fetches."""
        # Give each failed fetch its own key, so one deduplication pass keeps all failures and each slug's latest payload.
        is_failed = F.col("city_slug").isNull()
        fetches = _decode_fetches(responses).withColumn(
            "failure", F.when(is_failed, F.col("response_id"))
        )
        latest = keep_latest(fetches, ["city_slug", "failure"], FETCH_ORDER)
        latest = latest.withColumn(
            "stored_key", snapshot_key(to_path_segment(F.col("city_slug")))
        )
        with cached(
            latest.select(
                *SNAPSHOT_SCHEMA.names, "state", "status", "error", "document"
            )
        ) as deduplicated:
            partition_counts = dict(
                deduplicated.groupBy(F.when(~is_failed, self.index.layout.value))
                .count()
                .collect()
            )
            failure_count = partition_counts.pop(None, 0)
            run_concurrently(
                self.spark,
                lambda: self._store(
                    deduplicated.filter(~is_failed), sorted(partition_counts)
                ),
                lambda: self.failures.add_new(deduplicated.filter(is_failed)),
            )
        return failure_count

    def _store(self, fetches: DataFrame, folders: list[str]) -> None:
        """Write the objects before updating the index, so an interrupted write is retried on the next run."""
        if folders:
            with cached(self.index.changes(fetches, folders)) as changes:
                put_documents(
                    fetches.join(changes, "city_slug", "left_semi"), self.root
                )
                self.index.apply(changes, folders)

    def read(self) -> DataFrame:
        """Return all snapshots, with each object's content in `document`."""
        return self.index.read().withColumn(
            "document", read_stored_document(self.spark, self.root)
        )

    def find(self, slug: str) -> DataFrame:
        """Look up the snapshot for `slug`, reading only its index partition and its object."""
        lookup_key = self.spark.range(1).select(F.lit(slug).alias("city_slug"))
        entry = self.index.read(self.index.folders_of(lookup_key)).filter(
            F.col("city_slug") == slug
        )
        return entry.withColumn("document", read_stored_document(self.spark, self.root))
