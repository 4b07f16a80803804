"""Historical queries over the lake, which retains the versions that the keyed table overwrites."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.times import DAY, floor_div, to_micros, micros_between
from skytally.operators.latest import keep_latest
from skytally.operators.sequences import collapse_runs, even_slices, with_position
from skytally.plans.ingestion.merge import get_latest_observations
from skytally.schemas import READING_KEY, READING_VALUES, READING_VERSION
from skytally.storage.lake import Lake


def read_window(
    spark: SparkSession, lake_root: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the latest version of each reading from `start` up to `end`, scanning only that range's partitions."""
    readings = get_latest_observations(Lake(spark, lake_root).read_range(start, end))
    return readings.select(
        "source", "city", "obs_time_utc", *READING_VALUES, "seq", "dt", "hour"
    )


def get_readings_as_of(
    lake: DataFrame, first_moment: datetime, moments: int, step: timedelta = DAY
) -> DataFrame:
    """Return each series' latest observed and ingested reading as of evenly spaced snapshot times.

    Rows are first reduced to the latest one that became available between consecutive snapshots. Only those
    are forward-filled, so the lake is scanned once and never cross-joined with the snapshot times.
    """
    series_key = ["city", "source"]
    order_cols = ["obs_time_utc", *READING_VERSION]
    available_at = F.greatest("ingest_ts", "obs_time_utc")
    first_snapshot_index = -floor_div(
        micros_between(available_at, F.lit(first_moment)), to_micros(step)
    )
    candidates = (
        lake.filter(F.col("city").isNotNull())
        .withColumn("moment_no", F.greatest(first_snapshot_index, F.lit(0)))
        .filter(F.col("moment_no") < moments)
    )
    series_window = Window.partitionBy(*series_key).orderBy("moment_no")
    as_of = F.timestamp_micros(
        F.unix_micros(F.lit(first_moment)) + F.col("held_at") * to_micros(step)
    )
    return (
        keep_latest(candidates, [*series_key, "moment_no"], order_cols)
        .withColumn(
            "best", F.max(F.struct(*order_cols, *READING_VALUES)).over(series_window)
        )
        .withColumn("until", F.lead("moment_no", default=moments).over(series_window))
        .withColumn("held_at", F.explode(F.sequence("moment_no", F.col("until") - 1)))
        .select(as_of.alias("as_of"), "source", "city", "best.*")
        .select("as_of", "source", "city", "obs_time_utc", *READING_VALUES, "seq")
    )


def list_revisions(lake: DataFrame) -> DataFrame:
    """Return every version, with its validity interval, of each reading whose values changed between polls."""
    polls = lake.select(*READING_KEY, *READING_VERSION, *READING_VALUES)
    values = F.struct(*READING_VALUES)
    revised = (
        polls.groupBy(*READING_KEY)
        .agg((F.min(values) != F.max(values)).alias("revised"))
        .filter("revised")
    )
    join_condition = [
        F.col(f"polls.{name}").eqNullSafe(F.col(f"revised.{name}"))
        for name in READING_KEY
    ]
    revised_polls = (
        polls.alias("polls")
        .join(revised.alias("revised"), join_condition, "left_semi")
        .distinct()
    )

    key_and_order = (READING_KEY, READING_VERSION)
    versions = collapse_runs(
        even_slices(revised_polls, *key_and_order), *key_and_order, READING_VALUES
    ).select("*", "first.*")
    return with_position(even_slices(versions, *key_and_order), *key_and_order).select(
        "source",
        "city",
        "obs_time_utc",
        F.col("position").cast("int").alias("version_no"),
        *READING_VALUES,
        "seq",
        F.col("ingest_ts").alias("valid_from"),
        F.col("next.ingest_ts").alias("valid_to"),
        F.col("length").alias("polls"),
    )
