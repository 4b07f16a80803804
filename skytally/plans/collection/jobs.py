"""Collection jobs that call the provider APIs, land the responses and publish them downstream."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.plans.collection.messages import build_raw_messages, route_responses
from skytally.plans.collection.payloads import responses_to_polls
from skytally.plans.collection.requests import DEFAULT_CITY, build_requests
from skytally.plans.collection.snapshots import SnapshotStore
from skytally.schemas import (
    COLLECTOR_RUN_SCHEMA,
    POLL_CYCLE_SCHEMA,
    PROVIDER_SCHEMA,
    RESPONSE_SCHEMA,
)
from skytally.sources.http import Fetcher
from skytally.sources.tables import read_table, table_path
from skytally.sources.topics import open_topics
from skytally.storage import writes

log = logging.getLogger(__name__)


def collect_responses(
    spark: SparkSession,
    runs_path: str,
    providers_path: str,
    landing_dir: str,
    fetcher: Fetcher,
    batch: str | None = None,
    default_city: str = DEFAULT_CITY,
) -> None:
    """Call every provider for every listed city, and land each request's status and body, or its error.

    Appends to three tables under `landing_dir`: `poll_cycles` (one cycle per run), `api_responses`
    (the raw responses) and `provider_polls` (the same responses, flattened for ingestion).
    A named `batch` is idempotent: rerunning it makes no API calls.
    """
    runs = read_table(spark, runs_path, COLLECTOR_RUN_SCHEMA)
    providers = read_table(spark, providers_path, PROVIDER_SCHEMA)
    run_cycles(
        runs,
        runs,
        providers,
        landing_dir,
        fetcher,
        batch or writes.new_batch_name(),
        default_city,
    )


def run_cycles(
    due_runs: DataFrame,
    runs: DataFrame,
    providers: DataFrame,
    landing_dir: str,
    fetcher: Fetcher,
    batch: str,
    default_city: str,
) -> None:
    """Run a poll cycle for each of `due_runs`. Retrying an interrupted batch resumes its original cycles."""
    spark = runs.sparkSession
    cycle_id = F.xxhash64(F.lit(batch), "run_id").alias("cycle_id")
    cycles = due_runs.select(
        cycle_id, "run_id", F.lit(fetcher.clock()).alias("started_at")
    )
    files = writes.append_once(cycles, table_path(landing_dir, "poll_cycles"), batch)
    runs = runs.join(
        spark.read.schema(POLL_CYCLE_SCHEMA).parquet(*files), "run_id", "left_semi"
    )

    # Start response IDs at the current time so they increase across batches without reading earlier ones.
    responses = fetcher.fetch(
        build_requests(runs, providers, default_city), first_id=time.time_ns()
    )
    files = writes.append_once(
        responses, table_path(landing_dir, "api_responses"), batch
    )

    landed_responses = spark.read.schema(responses.schema).parquet(*files)
    writes.append_once(
        responses_to_polls(landed_responses, cycle_id),
        table_path(landing_dir, "provider_polls"),
        batch,
    )


def publish_messages(spark: SparkSession, responses_path: str, topics: str) -> None:
    """Publish landed responses as five-field messages in one pass, routing invalid ones to the reject topic."""
    open_topics(topics).publish(
        route_responses(read_table(spark, responses_path, RESPONSE_SCHEMA))
    )


def publish_raw_payloads(spark: SparkSession, responses_path: str, topics: str) -> None:
    """Publish each valid payload in full to the raw topic, blocking until all are delivered."""
    open_topics(topics).publish(
        build_raw_messages(read_table(spark, responses_path, RESPONSE_SCHEMA))
    )


def update_snapshots(
    spark: SparkSession, responses_path: str, snapshots_root: str
) -> None:
    """Overwrite each city's JSON snapshot with its latest valid payload, and record failed fetches."""
    store = SnapshotStore(spark, snapshots_root)
    failure_count = store.update(read_table(spark, responses_path, RESPONSE_SCHEMA))
    log.info(
        "%d fetches brought no payload; they are listed in %s",
        failure_count,
        store.failures.path,
    )
