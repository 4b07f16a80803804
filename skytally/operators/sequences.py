"""Order-dependent time series operators that avoid sorting a whole series in one task.

A window partitioned by key puts all of the key's rows in one task. These operators partition by key and
`slice_no` instead, then reconcile slice boundaries using at most two rows per slice. `time_slices` or
`even_slices` adds that column, and results do not depend on how the rows are sliced.

`order_cols` must start with the time column and uniquely identify a row within a key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from skytally.functions.times import SECOND, period_number, periods_within
from skytally.operators.joins import null_safe_left_join
from skytally.session import materialize

_SMALL_CLUSTER_CORES = 16


def _scale_slice_length(df: DataFrame, slice_length: timedelta) -> timedelta:
    """Shorten slices on clusters with more cores so that a hot key does not cause straggler tasks."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(slice_length / math.ceil(cores / _SMALL_CLUSTER_CORES), SECOND)


def time_slices(df: DataFrame, time_col: str, slice_length: timedelta) -> DataFrame:
    """Add `slice_no` by time interval, without a shuffle. `slice_length` is scaled down on larger clusters."""
    return df.withColumn(
        "slice_no", period_number(time_col, _scale_slice_length(df, slice_length))
    )


def even_slices(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition into evenly sized slices, for series in which any number of rows may share a timestamp.

    The range boundaries are sampled, so the result is materialized to keep them stable for downstream steps.
    """
    return materialize(
        df.repartitionByRange(*key, *order_cols).withColumn(
            "slice_no", F.spark_partition_id()
        )
    )


def overlapping_slices(
    df: DataFrame, time_col: str, slice_length: timedelta, reach: timedelta
) -> DataFrame:
    """Add `slice_no`, replicating rows near a boundary into the adjacent slice with `at_home` set to false.

    For each row where `at_home` is true, a window over the slice then includes all rows within `reach` of it.
    """
    slice_length = max(_scale_slice_length(df, slice_length), 2 * reach)
    sliced = df.withColumn(
        "slice_no", F.explode(periods_within(time_col, slice_length, reach))
    )
    return sliced.withColumn(
        "at_home", F.col("slice_no") == period_number(time_col, slice_length)
    )


def with_previous_time(
    sliced: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `previous_time`, the timestamp of the key's preceding row in any slice, or null for its first row."""
    time_col = order_cols[0]
    slice_window = Window.partitionBy(*key, "slice_no").orderBy(*order_cols)
    with_lag_lead = sliced.withColumns(
        {
            "previous_time": F.lag(time_col).over(slice_window),
            "next_time": F.lead(time_col).over(slice_window),
        }
    )
    slice_first_rows = (
        with_lag_lead.filter("previous_time IS NULL OR next_time IS NULL")
        .withColumn(
            "across_seam",
            F.lag(time_col).over(Window.partitionBy(*key).orderBy(*order_cols)),
        )
        .filter("previous_time IS NULL")
        .select(*sliced.columns, F.col("across_seam").alias("previous_time"))
    )
    return (
        with_lag_lead.filter("previous_time IS NOT NULL")
        .drop("next_time")
        .unionByName(slice_first_rows)
    )


def with_position(
    sliced: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each key."""
    cumulative_count = F.sum("count").over(Window.partitionBy(*key).orderBy("slice_no"))
    offsets = (
        sliced.groupBy(*key, "slice_no")
        .count()
        .select(
            *key, "slice_no", (cumulative_count - F.col("count")).alias("earlier_rows")
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*key, "slice_no").orderBy(*order_cols)
    )
    return null_safe_left_join(sliced, offsets, [*key, "slice_no"]).select(
        *sliced.columns, (F.col("earlier_rows") + slice_row_number).alias("position")
    )


def collapse_runs(
    sliced: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    maxima: Sequence[str] = (),
    fewest_rows: int = 1,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_cols` into one row per run (gaps and islands).

    Runs shorter than `fewest_rows` are dropped. Besides `key` and `value_cols`, each run has its
    `length`, the maximum of each column in `maxima`, and three structs of `order_cols`: `first`
    and `last` for its own rows, and `next` for the following row, or null if the run is still open.
    """
    partial_runs = _find_partial_runs(sliced, key, order_cols, value_cols, maxima)
    at_boundary = (F.col("piece_no") == 1) | F.col("next").isNull()
    # Interior runs are already complete and stay partitioned by slice; only boundary runs are merged across slices.
    candidate_runs = partial_runs.filter(at_boundary | (F.col("length") >= fewest_rows))
    runs = _merge_boundary_runs(
        candidate_runs.withColumn("inside", F.when(~at_boundary, F.col("slice_no"))),
        [*key, "inside"],
        value_cols,
        maxima,
    )
    return runs.filter(F.col("length") >= fewest_rows).select(
        *key, *value_cols, "first", "last", "next", "length", *maxima
    )


def _differs_from_previous(value_cols: Sequence[str], window: WindowSpec) -> Column:
    return ~F.struct(*value_cols).eqNullSafe(F.lag(F.struct(*value_cols)).over(window))


def _running_count(flag_col: str, window: WindowSpec) -> Column:
    return F.count_if(flag_col).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _find_partial_runs(
    sliced: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Find the runs within each slice by computing running aggregates and keeping the last row of each run.

    Most runs are a single row, so grouping by run would hold about as many entries in memory as a task has rows.
    """
    slice_window = Window.partitionBy("slice_no", *key).orderBy(*order_cols)
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)

    def first_in_run(column: str) -> Column:
        return F.last(F.when(F.col("changed"), F.col(column)), ignorenulls=True).over(
            running_window
        )

    def max_in_run(column: str) -> Column:
        """Return the run's running maximum. `piece_no` never decreases, so the largest struct is in the current run."""
        return F.max(F.struct("piece_no", column)).over(running_window)[column]

    flagged = sliced.withColumns(
        {
            "changed": _differs_from_previous(value_cols, slice_window),
            "row_no": F.row_number().over(slice_window),
        }
    )
    running_stats = flagged.withColumn(
        "piece_no", _running_count("changed", slice_window)
    ).select(
        "slice_no",
        *key,
        "piece_no",
        *value_cols,
        F.struct(*[first_in_run(column).alias(column) for column in order_cols]).alias(
            "first"
        ),
        F.struct(*order_cols).alias("last"),
        F.lead(F.struct(*order_cols)).over(slice_window).alias("next"),
        (F.col("row_no") - first_in_run("row_no") + 1).cast("long").alias("length"),
        *[max_in_run(column).alias(column) for column in maxima],
        F.lead("changed", default=True).over(slice_window).alias("ends_piece"),
    )
    return running_stats.filter("ends_piece").drop("ends_piece")


def _merge_boundary_runs(
    partial_runs: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    maxima: Sequence[str],
) -> DataFrame:
    """Merge each slice's first run with the previous slice's last run when their values match."""
    key_window = Window.partitionBy(*key).orderBy("slice_no", "piece_no")
    starts_run = (F.col("piece_no") > 1) | _differs_from_previous(
        value_cols, key_window
    )
    return (
        partial_runs.withColumns(
            {
                "starts_run": starts_run,
                "next": F.coalesce("next", F.lead("first").over(key_window)),
            }
        )
        .withColumn("run_no", _running_count("starts_run", key_window))
        .groupBy(*key, "run_no", *value_cols)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("next", "last").alias("next"),
            F.sum("length").alias("length"),
            *[F.max(column).alias(column) for column in maxima],
        )
    )
