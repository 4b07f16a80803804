"""Ingestion queries over a data directory. Any output is written to a new workspace."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from skytally.functions import measures, times
from skytally.plans.collection.payloads import responses_to_polls
from skytally.plans.ingestion import jobs, manifests, merge, normalize, zones
from skytally.schemas import OPENWEATHERMAP, WEATHERAPI
from skytally.session import new_workspace_path
from skytally.sources.tables import load, table_path
from skytally.storage.lake import PARTITION_COLUMNS, Lake, with_partition_columns
from skytally.storage.tables import open_observation_table


def _load_source_polls(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return load(spark, data_dir, "provider_polls").filter(F.col("source") == source)


def _load_observation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.extract_observation_keys(load(spark, data_dir, "provider_polls"))


def ingest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all polls into a copy of the keyed table and return its contents."""
    target_path = new_workspace_path(spark, "observations")
    jobs.merge_observations(
        spark, table_path(data_dir, "observation_store"), target_path
    )
    jobs.ingest_polls(
        spark,
        table_path(data_dir, "provider_polls"),
        target_path,
        new_workspace_path(spark, "lake"),
    )
    return open_observation_table(spark, target_path).read()


def lake_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all valid polls to a new lake and return its contents."""
    lake_root = new_workspace_path(spark, "lake")
    jobs.archive_polls(spark, table_path(data_dir, "provider_polls"), lake_root)
    return Lake(spark, lake_root).read()


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive polls to a new lake in hourly batches, replay the last hour and return the file manifest."""
    polls_path = table_path(data_dir, "provider_polls")
    lake_root = new_workspace_path(spark, "lake")
    if reports := jobs.archive_hours(spark, polls_path, lake_root, one_file_each=True):
        jobs.archive_hours(
            spark,
            polls_path,
            lake_root,
            datetime.fromisoformat(f"{reports[-1].batch}Z"),
            one_file_each=True,
        )
    return manifests.list_stored_objects(Lake(spark, lake_root))


def backfill_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new lake from exported observations and return its contents."""
    lake_root = new_workspace_path(spark, "lake")
    jobs.backfill_exports(spark, table_path(data_dir, "observation_imports"), lake_root)
    return (
        Lake(spark, lake_root)
        .read()
        .select(normalize.flip_sign_bit("seq").alias("import_id"), "*")
        .drop("seq")
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole lake into a copy of the keyed table and return each row with its merge action."""
    target_path = new_workspace_path(spark, "observations")
    jobs.merge_observations(
        spark, table_path(data_dir, "observation_store"), target_path
    )
    jobs.merge_observations(
        spark, table_path(data_dir, "observation_lake"), target_path
    )
    return merge.with_merge_action(
        open_observation_table(spark, target_path).read(),
        load(spark, data_dir, "observation_store"),
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the keyed table from the lake alone and return its contents."""
    target_path = new_workspace_path(spark, "observations")
    jobs.merge_observations(
        spark, table_path(data_dir, "observation_lake"), target_path
    )
    return open_observation_table(spark, target_path).read()


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of polls that fail validation."""
    return jobs.quarantine_polls(
        spark,
        table_path(data_dir, "provider_polls"),
        new_workspace_path(spark, "rejects"),
    )


def cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audit table of inserted, modified and submitted rows and expected lake files per poll cycle."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("provider_polls", "poll_cycles", "observation_store")
    ]
    return jobs.audit_cycles(
        spark, *input_paths, new_workspace_path(spark, "cycle-audit")
    )


def normalize_weatherapi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize weatherapi records, which use local times and wind speeds in km/h."""
    return normalize.to_observations(_load_source_polls(spark, data_dir, WEATHERAPI))


def normalize_owm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize openweathermap records, which use epoch times and wind speeds in m/s."""
    return normalize.to_observations(
        _load_source_polls(spark, data_dir, OPENWEATHERMAP)
    )


def union_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both providers' observations, including duplicates, in a single pass over the polls."""
    return normalize.to_observations(load(spark, data_dir, "provider_polls"))


def local_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local times to UTC using each city's time zone, and report the difference from the default zone."""
    return zones.convert_local_times(
        load(spark, data_dir, "provider_polls"), load(spark, data_dir, "cities")
    )


def epoch_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each openweathermap record's epoch seconds and UTC timestamp (null if invalid)."""
    records = normalize.parse_successful_polls(
        _load_source_polls(spark, data_dir, OPENWEATHERMAP), {"dt": doc.NUMBER}
    )
    epoch_times = records.selectExpr("seq", "record.dt AS epoch_seconds")
    return epoch_times.withColumn(
        "obs_time_utc", times.epoch_to_utc(F.col("epoch_seconds"))
    )


def wind_kph_to_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weatherapi record's wind speed in km/h and m/s."""
    records = normalize.parse_successful_polls(
        _load_source_polls(spark, data_dir, WEATHERAPI), {"wind_kph": doc.NUMBER}
    )
    speeds = records.select("seq", "record.wind_kph")
    return speeds.withColumn("wind_speed_ms", measures.kph_to_ms(F.col("wind_kph")))


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported time string and its parsed UTC timestamp (null if invalid)."""
    raw_times = load(spark, data_dir, "observation_imports").select(
        "import_id", F.col("obs_time_utc").alias("time_text")
    )
    return raw_times.withColumn(
        "obs_time_utc", times.exported_to_utc(F.col("time_text"))
    )


def drop_invalid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported observations that have a parseable timestamp."""
    return normalize.parse_exports(load(spark, data_dir, "observation_imports"))


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source, date and hour partition values for each lake row."""
    return with_partition_columns(load(spark, data_dir, "observation_lake")).select(
        "seq", "obs_time_utc", *PARTITION_COLUMNS
    )


def lake_object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target lake object prefix for each valid poll."""
    observations = with_partition_columns(_load_observation_keys(spark, data_dir))
    return manifests.with_object_prefix(
        observations, load(spark, data_dir, "poll_cycles")
    ).select("seq", "object_prefix")


def partition_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake objects that each poll cycle produces."""
    return manifests.list_objects(
        _load_observation_keys(spark, data_dir), load(spark, data_dir, "poll_cycles")
    )


def manifest_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line preview of each poll cycle's first five lake partitions."""
    return manifests.preview_partitions(_load_observation_keys(spark, data_dir))


def match_upsert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each valid poll's key is new and how its version compares with the stored row."""
    polls = (
        _load_observation_keys(spark, data_dir)
        .select("seq", "source", "city", "obs_time_utc", "ingest_ts")
        .distinct()
    )
    return merge.compare_with_stored(
        polls, load(spark, data_dir, "observation_store")
    ).drop("ingest_ts")


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that upserting all polls into the keyed table would insert, modify and submit."""
    return merge.compute_merge_counts(
        _load_observation_keys(spark, data_dir),
        load(spark, data_dir, "observation_store"),
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate the keyed table's uniqueness constraint."""
    return merge.find_duplicate_keys(load(spark, data_dir, "observation_store"))


def responses_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated observations, without `raw`, from the message and snapshot collectors' nested payloads."""
    polls = responses_to_polls(
        load(spark, data_dir, "api_responses"), cycle_id=F.lit(None)
    )
    return merge.get_latest_observations(
        normalize.to_observations(polls).drop("raw", "cycle_id")
    )
