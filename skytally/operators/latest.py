"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null keys are treated as equal.

    Spark applies the top-1 limit before and after the shuffle, so even a hot key shuffles at most
    one row per input partition, and unused columns are still pruned from the scan.
    """
    newest_first = Window.partitionBy(*key).orderBy(
        *[F.desc(column) for column in version_cols]
    )
    return (
        df.withColumn("recency", F.row_number().over(newest_first))
        .filter("recency = 1")
        .drop("recency")
    )
