"""Detect and repair drift between the keyed table and the lake, which are not written atomically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_date
from skytally.schemas import READING_KEY, READING_VERSION
from skytally.session import materialize
from skytally.storage import writes
from skytally.storage.lake import Lake, read_observations, with_partition_columns

DRIFT_CLASSES = ("lake_only", "store_only", "in_step", "store_behind", "lake_behind")


def classify_keys(store: DataFrame, lake: DataFrame) -> DataFrame:
    """Assign a `drift` class to every key in either table by comparing its latest version in each."""
    version = F.struct(*READING_VERSION)
    versions = store.select(*READING_KEY, version.alias("in_store")).unionByName(
        lake.select(*READING_KEY, version.alias("in_lake")), allowMissingColumns=True
    )
    store_version = F.max("in_store")
    lake_version = F.max("in_lake")
    drift = (
        F.when(store_version.isNull(), "lake_only")
        .when(lake_version.isNull(), "store_only")
        .when(store_version == lake_version, "in_step")
        .when(store_version < lake_version, "store_behind")
        .otherwise("lake_behind")
    )
    return versions.groupBy(*READING_KEY).agg(drift.alias("drift"))


def count_drift(drifted_keys: DataFrame, store: DataFrame) -> DataFrame:
    """Count the keys in each drift class per source and UTC date.

    The `in_step` count is derived from the store keys that have not drifted, avoiding a second scan of the lake.
    """
    counts = {name: F.count_if(F.col("drift") == name) for name in DRIFT_CLASSES}
    counts["in_step"] = (
        F.count("is_stored")
        - counts["store_only"]
        - counts["store_behind"]
        - counts["lake_behind"]
    )
    store_keys = (
        store.select(*READING_KEY).distinct().withColumn("is_stored", F.lit(True))
    )
    return (
        drifted_keys.unionByName(store_keys, allowMissingColumns=True)
        .groupBy("source", utc_date("obs_time_utc").alias("obs_date"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )


def reconcile(
    spark: SparkSession,
    table_path: str,
    observations_path: str,
    drift_path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Write the keys that differ between the keyed table and the lake to a new table, and return daily counts.

    Compares the given UTC date range, or all dates by default.
    """
    store, lake = (
        read_observations(spark, path, first_date, last_date)
        for path in (table_path, observations_path)
    )
    drifted_keys = writes.create(
        classify_keys(store, lake).filter(F.col("drift") != "in_step"), drift_path
    )
    return count_drift(drifted_keys, store)


def find_missing_from_lake(store: DataFrame, lake: DataFrame) -> DataFrame:
    """Return store rows whose `seq` is missing from the lake, even if it has the same reading from another poll."""
    min_seq, max_seq = store.agg(F.min("seq"), F.max("seq")).first()
    lake_seqs = (
        lake.filter(F.col("seq").between(min_seq, max_seq)).select("seq").distinct()
    )
    return store.join(lake_seqs, "seq", "left_anti")


def repair_lake(
    spark: SparkSession,
    table_path: str,
    lake_root: str,
    history_path: str | None = None,
) -> DataFrame:
    """Backfill the lake with rows found only in the keyed table, and return them.

    Missing rows are recomputed on each run, so rerunning or resuming a repair creates no duplicates.
    `history_path` points to read-only observations that count as part of the lake but are stored outside it.
    """
    lake = Lake(spark, lake_root)
    lake_seqs = lake.read().select("seq")
    if history_path:
        lake_seqs = lake_seqs.union(
            read_observations(spark, history_path).select("seq")
        )
    missing = materialize(
        find_missing_from_lake(read_observations(spark, table_path), lake_seqs)
    )
    lake.append(missing)
    return with_partition_columns(missing.select("seq", *missing.drop("seq").columns))
