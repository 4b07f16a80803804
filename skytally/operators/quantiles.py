"""Exact percentiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import LookupTable
from skytally.session import materialize

# Log-scale bins per factor of e. Fewer than 50,000 bins cover the full 64-bit integer range.
_BINS_PER_E_FOLD = 512


def _bin_index(value: Column) -> Column:
    return F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BINS_PER_E_FOLD
    )


def exact_percentiles(
    df: DataFrame, key: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute one column per entry in `percentiles` for each key: the value at rank ceil(n * percent / 100).

    A histogram locates the narrow bin containing each target rank, and only the distinct values in
    those bins are sorted. `df` is read twice. Keys and values must not be null.
    """
    binned = df.select(*key, value_col, _bin_index(F.col(value_col)).alias("bin"))
    key_window = Window.partitionBy(*key)
    target_bins = (
        binned.groupBy(*key, "bin")
        .count()
        .withColumn(
            "below", F.sum("count").over(key_window.orderBy("bin")) - F.col("count")
        )
        .withColumn("total", F.sum("count").over(key_window))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("position_in_bin", F.expr("(total * percent + 99) div 100 - below"))
        .filter("position_in_bin BETWEEN 1 AND count")
        .select(*key, "bin", "percent", "position_in_bin")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*key, "percent").orderBy(value_col)
    )
    return (
        LookupTable(materialize(target_bins), [*key, "bin"])
        .attach(binned, how="inner")
        .groupBy(*key, "percent", "position_in_bin", value_col)
        .count()
        .withColumn("reached", cumulative_count)
        .filter("reached >= position_in_bin")
        .groupBy(*key)
        .agg(
            *[
                F.min(F.when(F.col("percent") == percent, F.col(value_col))).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
