"""Read-only analysis of how merging observations affects the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import hour_number
from skytally.operators.joins import null_safe_left_join
from skytally.operators.latest import keep_latest
from skytally.schemas import READING_KEY, READING_VALUES, READING_VERSION
from skytally.session import materialize


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Return the latest row per source, city and observation time, preserving its null values."""
    return keep_latest(observations, READING_KEY, READING_VERSION)


def compare_with_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add `stored_seq` and `outcome`: 'new' for an unmatched key, else 'newer', 'same' or 'older' than the stored row."""
    stored_versions = get_latest_observations(stored).select(
        *READING_KEY, F.struct(*READING_VERSION).alias("held")
    )
    version = F.struct(*READING_VERSION)
    outcome = (
        F.when(F.col("held").isNull(), "new")
        .when(version > F.col("held"), "newer")
        .when(version == F.col("held"), "same")
        .otherwise("older")
    )
    joined = null_safe_left_join(incoming, stored_versions, READING_KEY)
    return joined.select(
        *incoming.columns,
        F.col("held.seq").alias("stored_seq"),
        outcome.alias("outcome"),
    )


def _deduplicate_polls(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate polls, adding a `copies` count, the `outcome` and a `writes` flag for inserts and updates.

    Polls apply in version order, so each supersedes earlier ones and only needs comparing with the stored row.
    """
    polls = observations.groupBy(*READING_KEY, *READING_VERSION, "cycle_id").agg(
        F.count("*").alias("copies")
    )
    return compare_with_stored(polls, stored).withColumn(
        "writes", F.col("outcome").isin("new", "newer")
    )


def compute_merge_counts(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row with the counts of inserted (`upserted`), updated (`modified`) and submitted (`ops`) rows."""
    insert_count = F.count_distinct(
        F.when(F.col("outcome") == "new", F.struct(*READING_KEY))
    )
    return _deduplicate_polls(observations, stored).agg(
        insert_count.alias("upserted"),
        (F.count_if("writes") - insert_count).alias("modified"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("ops"),
    )


def summarize_cycles(
    observations: DataFrame, stored: DataFrame, cycles: DataFrame
) -> DataFrame:
    """Return the `compute_merge_counts` metrics and the expected lake file count for each poll cycle."""
    polls = materialize(_deduplicate_polls(observations, stored))
    cycle_counts = polls.groupBy("cycle_id").agg(
        F.count_if("writes").alias("writes"),
        F.sum("copies").alias("ops"),
        F.count_distinct("source", hour_number("obs_time_utc")).alias("n_files"),
    )
    insert_counts = (
        polls.filter(F.col("outcome") == "new")
        .groupBy(*READING_KEY)
        .agg(F.min_by("cycle_id", F.struct(*READING_VERSION)).alias("cycle_id"))
        .groupBy("cycle_id")
        .agg(F.count("*").alias("upserted"))
    )
    return (
        cycles.join(cycle_counts, "cycle_id", "left")
        .join(insert_counts, "cycle_id", "left")
        .fillna(0, ["writes", "ops", "n_files", "upserted"])
        .selectExpr(
            "cycle_id",
            "started_at",
            "upserted",
            "writes - upserted AS modified",
            "ops",
            "n_files",
        )
    )


def with_merge_action(merged: DataFrame, before: DataFrame) -> DataFrame:
    """Add `action` to a merged table's rows: 'inserted', 'updated' or 'kept', compared with `before`."""
    action = F.expr(
        "CASE outcome WHEN 'new' THEN 'inserted' WHEN 'newer' THEN 'updated' ELSE 'kept' END"
    )
    return compare_with_stored(merged, before).select(
        *merged.columns, action.alias("action")
    )


def find_duplicate_keys(stored: DataFrame) -> DataFrame:
    """Return each duplicate key with its row count, distinct variant count and the `seq` of the row to keep."""
    variants = stored.groupBy(*READING_KEY, *READING_VALUES).agg(
        F.count("*").alias("copies"), F.max(F.struct(*READING_VERSION)).alias("version")
    )
    return (
        variants.groupBy("source", "city", "obs_time_utc")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.max("version")["seq"].alias("keep_seq"),
        )
        .filter("copies > 1")
    )
