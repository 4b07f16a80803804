"""Manifests of the lake objects expected from each poll cycle and of those actually stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.names import lake_folder, lake_object_prefix
from skytally.storage.lake import PARTITION_COLUMNS, Lake, with_partition_columns


def _aggregate_cycle_partitions(observations: DataFrame) -> DataFrame:
    """Count observations, returning at most one row per cycle, source and hour regardless of cycle size."""
    return (
        with_partition_columns(observations)
        .groupBy("cycle_id", *PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )


def with_object_prefix(df: DataFrame, cycles: DataFrame) -> DataFrame:
    """Add `object_prefix` to rows with `cycle_id` and lake partition columns; null for an unknown cycle."""
    joined = df.join(cycles.select("cycle_id", "started_at"), "cycle_id", "left")
    return joined.select(
        *df.columns, lake_object_prefix("started_at").alias("object_prefix")
    )


def list_objects(observations: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return the row count and object prefix for each cycle and lake partition."""
    return with_object_prefix(_aggregate_cycle_partitions(observations), cycles)


def list_stored_objects(lake: Lake) -> DataFrame:
    """Scan the lake and return one row per data file. `batch_tag` is null for files not written by a named batch."""
    file_stats = (
        lake.read_files()
        .groupBy(*PARTITION_COLUMNS, "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
    batch_tag = F.regexp_substr(
        "file_name", F.lit(r"(?<=^batch_).+(?=_[0-9a-f]{8}\.parquet$)")
    ).alias("batch_tag")
    object_key = F.concat_ws("/", lake_folder(), "file_name").alias("object_key")
    objects = file_stats.select(
        batch_tag, *PARTITION_COLUMNS, object_key, "row_count", "min_seq", "max_seq"
    )
    return objects.withColumn(
        "batch_files", F.count("*").over(Window.partitionBy("batch_tag"))
    )


def preview_partitions(observations: DataFrame, limit: int = 5) -> DataFrame:
    """Return each cycle's lake partition count and a one-line preview of the first `limit` partition paths."""
    cycle_window = Window.partitionBy("cycle_id").orderBy(*PARTITION_COLUMNS)
    preview_entry = F.when(
        F.col("position") <= limit, F.struct("position", lake_folder().alias("folder"))
    )
    preview_paths = F.array_join(
        F.sort_array(F.collect_list(preview_entry))["folder"], "; "
    )
    ellipsis = F.when(F.count("*") > limit, " ...").otherwise("")
    return (
        _aggregate_cycle_partitions(observations)
        .withColumn("position", F.row_number().over(cycle_window))
        .groupBy("cycle_id")
        .agg(
            F.count("*").alias("folders"),
            F.concat(preview_paths, ellipsis).alias("preview"),
        )
    )
