"""Batch and streaming readers for Parquet tables, always with an explicit schema."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.schemas import TABLE_SCHEMAS
from skytally.session import configure
from skytally.storage.files import Folder


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory."""
    return configure(spark).read.schema(schema).parquet(path).selectExpr(*schema.names)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, oldest first. A single file yields one micro-batch."""
    if Folder(spark, path).is_file():
        # The file source accepts only directories and glob patterns.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, f"{{{name}}}")
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(**(options or {}))
        .parquet(path)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a standard table from a data directory."""
    return read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
