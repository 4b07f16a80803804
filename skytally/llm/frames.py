"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators.joins import LookupTable
from skytally.session import materialize


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    name = _unique_column_name(df, "result")
    with_struct = df.withColumn(name, struct_col)
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in with_struct.schema[name].dataType.names}
    ).drop(name)


def null_safe_key(column: str) -> Column:
    """Wrap a column in a struct so that nulls match each other when it is used as a join key."""
    return F.struct(F.col(column).alias("value"))


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column] | Column],
    *,
    few_keys: bool = False,
) -> DataFrame:
    """Left-join a lookup table without column name collisions, and add the columns from `derive_columns`.

    `lookup_df` must be unique on its `key` column. `derive_columns` receives the other lookup columns as a
    struct, null for unmatched rows, and returns a name-to-column mapping or a struct. With `few_keys`,
    the lookup table's size is checked and it is broadcast if small enough.
    """
    key_name = _unique_column_name(df, "key")
    entry_name = _unique_column_name(df, "entry")
    table = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(entry_name),
    )
    keyed = df.withColumn(key_name, key)
    joined = (
        LookupTable(table, [key_name]).attach(keyed)
        if few_keys
        else keyed.join(table, key_name, "left")
    )
    new_columns = derive_columns(F.col(entry_name))
    joined = (
        with_struct_fields(joined, new_columns)
        if isinstance(new_columns, Column)
        else joined.withColumns(dict(new_columns))
    )
    return joined.drop(key_name, entry_name)


def with_group_totals(
    df: DataFrame, key: str, *aggregates: Column, having: str | None = None
) -> DataFrame:
    """Add aggregates over all rows with the same non-null key. With `having`, keep only the groups that satisfy it.

    The aggregates are materialized first, because Spark cannot split skewed partitions of a join fed by an aggregation.
    """
    totals = df.groupBy(key).agg(*aggregates)
    return df.join(
        materialize(totals.filter(having or "true")), key, "inner" if having else "left"
    )


def with_prefix_sum(
    df: DataFrame, group_col: str, order_by: Column, value_col: str
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each non-null `group_col` value.

    Rows are range-partitioned, summed within each partition and then offset by the totals of the
    preceding partitions, so a large group is distributed across many tasks.
    """

    def sum_preceding(window: Window) -> Column:
        return F.coalesce(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    partitioned = materialize(
        df.repartitionByRange(group_col, order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = partitioned.groupBy(group_col, "range").agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = totals.select(
        group_col,
        "range",
        sum_preceding(Window.partitionBy(group_col).orderBy("range")).alias("before"),
    )
    local_sum = sum_preceding(Window.partitionBy(group_col, "range").orderBy(order_by))
    return (
        partitioned.join(offsets, [group_col, "range"])
        .withColumn("before", F.col("before") + local_sum)
        .drop("range")
    )
