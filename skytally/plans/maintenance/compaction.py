"""Compaction of the small files created by per-cycle appends to the lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.joins import LookupTable
from skytally.session import materialize
from skytally.storage import writes
from skytally.storage.lake import PARTITION_COLUMNS, Lake


def compact(
    spark: SparkSession,
    lake_root: str,
    first_date: date | None = None,
    last_date: date | None = None,
    rows_per_file: int = 2_000_000,
) -> DataFrame:
    """Rewrite lake partitions with too many files or duplicate rows, and return stats for every partition.

    Already compacted partitions are skipped. An interrupted run loses no data: the next run first
    restores its staged rows. There must be no concurrent writes to these dates.
    """
    lake = Lake(spark, lake_root)
    date_range = (first_date, last_date)
    with writes.interrupted_rewrites(spark, lake.path, lake.schema) as recovered_rows:
        if recovered_rows is not None:
            lake.append(recovered_rows)

    target_file_count = F.least(
        "files", F.greatest(F.ceil(F.col("distinct_rows") / rows_per_file), F.lit(1))
    )
    partition_stats = _compute_partition_stats(
        lake, date_range, F.count_distinct("seq").alias("distinct_rows")
    )
    stats_before = materialize(
        partition_stats.withColumn("files_wanted", target_file_count)
    )

    target_partitions = stats_before.filter(
        "files > files_wanted OR rows > distinct_rows"
    ).select(*PARTITION_COLUMNS, "files_wanted")
    _compact_partitions(lake, lake.read(*date_range), target_partitions)

    stats_after = _compute_partition_stats(
        lake, date_range, F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq")
    )
    return materialize(
        stats_before.selectExpr(
            *PARTITION_COLUMNS, "rows AS rows_before", "files AS files_before"
        )
        .join(stats_after, list(PARTITION_COLUMNS))
        .selectExpr(
            *PARTITION_COLUMNS,
            "rows_before",
            "rows AS rows_after",
            "min_seq",
            "max_seq",
            "files_before",
            "files AS files_after",
        )
    )


def _compute_partition_stats(
    lake: Lake, date_range: tuple[date | None, date | None], *extra_aggs: Column
) -> DataFrame:
    """Compute `rows`, `files` and any extra aggregates per partition. Files are counted by their first row."""
    grouped = lake.read_files(*date_range).groupBy(*PARTITION_COLUMNS)
    return grouped.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("row_index") == 0).alias("files"),
        *extra_aggs,
    )


def _compact_partitions(
    lake: Lake, df: DataFrame, target_partitions: DataFrame
) -> None:
    file_counts_by_date = dict(
        target_partitions.groupBy("dt").agg(F.sum("files_wanted")).collect()
    )
    if not file_counts_by_date:
        return
    num_tasks = min(
        sum(file_counts_by_date.values()),
        int(lake.spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def repartition_by_output_file(
        deduplicated: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        file_bucket = F.pmod(F.xxhash64("seq"), "files_wanted")
        repartitioned = deduplicated.repartition(
            num_tasks, *partition_cols, file_bucket
        ).drop("files_wanted")
        return repartitioned.sortWithinPartitions(
            *partition_cols, "city", "obs_time_utc"
        )

    target_rows = LookupTable(target_partitions, PARTITION_COLUMNS).attach(
        df.filter(F.col("dt").isin(*file_counts_by_date)), how="inner"
    )
    writes.rewrite_partitions(
        target_rows.distinct(), lake.path, PARTITION_COLUMNS, repartition_by_output_file
    )
