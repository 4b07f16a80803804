"""Migrate a lake whose files have inconsistent schemas, such as those caused by per-batch type inference."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from skytally.functions.names import LAKE_FOLDER
from skytally.functions.times import exported_to_utc
from skytally.schemas import INSTANT, LONG, OBSERVATION_SCHEMA, TEXT, schema_of
from skytally.session import configure, materialize, ship_module_to_executors
from skytally.storage.files import Folder
from skytally.storage.lake import Lake
from skytally.storage.objects import resolve_filesystem

ship_module_to_executors(__name__)

log = logging.getLogger(__name__)

# Each column is cast by Arrow where possible, and otherwise passed as text for Spark to parse.
_RAW_ROW_SCHEMA = StructType(
    [
        *OBSERVATION_SCHEMA,
        *schema_of(**{f"{name}_text": TEXT for name in OBSERVATION_SCHEMA.names}),
        *schema_of(path=TEXT, row_index=LONG, has_seq=BooleanType()),
    ]
)
_ROWS_PER_BATCH = 8192


def migrate(spark: SparkSession, drifted_root: str, lake_root: str) -> DataFrame:
    """Copy a drifted lake into a new one with the observation schema, and return the new lake's control totals.

    Executors list the files and read each with its own schema, so any number of files and schemas is supported.
    Large files are split across tasks by row group. Missing columns are filled with null. The job fails if a
    value cannot be cast to its target type, reporting the file and column, or if the new lake's row count
    differs from the total in the source Parquet footers. The source lake is not modified.
    """
    drifted_uri = Folder(configure(spark), f"{drifted_root}/{LAKE_FOLDER}").address()
    lake = Lake(spark, lake_root)
    if Folder(spark, lake.path).find("[!_.]*"):
        raise FileExistsError(f"Migrate into a new lake; {lake.path} holds data.")

    row_groups = materialize(_list_row_groups(spark, drifted_uri))
    file_count, rows_before = row_groups.agg(
        F.count_if(F.col("row_group") == 0), F.zeroifnull(F.sum("row_count"))
    ).first()
    if file_count:
        lake.append(
            _read_raw_rows(row_groups, drifted_uri).select(
                *map(_conform_column, OBSERVATION_SCHEMA)
            )
        )

    totals = materialize(compute_control_totals(lake.read()))
    rows_after = totals.agg(F.sum("row_count")).first()[0] or 0
    if rows_after != rows_before:
        raise RuntimeError(
            f"{drifted_uri} has {rows_before} rows, but {rows_after} reached {lake.path}."
        )
    log.info("Migrated %d rows from %d files", rows_after, file_count)
    return totals


def compute_control_totals(observations: DataFrame) -> DataFrame:
    """Compute the row count, and the count and sum of the two drift-prone measures, per source and date."""
    return observations.groupBy("source", "dt").agg(
        F.count("*").alias("row_count"),
        F.count("humidity").alias("humidity_count"),
        F.count("pressure_hpa").alias("pressure_count"),
        F.sum("humidity").alias("humidity_sum"),
        F.sum("pressure_hpa").alias("pressure_sum"),
    )


def _list_row_groups(spark: SparkSession, uri: str) -> DataFrame:
    """List the row groups of all data files, repartitioning at each level: source, date, file and row group."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def expand_directories(directories: DataFrame, levels: float) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem = resolve_filesystem(uri)[0]
            for directory in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            _list_entries(filesystem, directory, levels), pa.string()
                        )
                    }
                )

        return directories.mapInArrow(list_entries, "path string").repartition(
            num_partitions, "path"
        )

    def list_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(
                {
                    "path": pa.array(
                        _list_entries(*resolve_filesystem(uri), levels=1), pa.string()
                    )
                }
            )

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = resolve_filesystem(uri)[0]
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            footer = pq.read_metadata(path, filesystem=filesystem)
            if group_indices := list(range(footer.num_row_groups)):
                counts = [
                    footer.row_group(group_index).num_rows
                    for group_index in group_indices
                ]
                row_ranges = {
                    "row_group": group_indices,
                    "first_row": [0, *accumulate(counts[:-1])],
                    "row_count": counts,
                }
                yield pa.record_batch(
                    {"path": [path] * len(group_indices), **row_ranges}
                )

    sources = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_sources, "path string")
        .repartition(num_partitions, "path")
    )
    paths = expand_directories(expand_directories(sources, 1), float("inf"))
    row_groups = paths.mapInArrow(
        read_footers, "path string, row_group long, first_row long, row_count long"
    )
    return row_groups.repartition(num_partitions, "path", "row_group")


def _list_entries(
    filesystem: fs.FileSystem, path: str, levels: float = float("inf")
) -> Iterator[str]:
    """Yield non-hidden files at or under `path`. Directories at depth `levels` are yielded without recursing."""
    if filesystem.get_file_info(path).is_file:
        yield path
        return
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if not entry.base_name.startswith(("_", ".")):
            yield from (
                [entry.path]
                if entry.is_file or levels == 1
                else _list_entries(filesystem, entry.path, levels - 1)
            )


def _read_raw_rows(row_groups: DataFrame, uri: str) -> DataFrame:
    schema = to_arrow_schema(_RAW_ROW_SCHEMA)

    def read_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for path, group_index, first_row, _ in (
            group.values() for batch in batches for group in batch.to_pylist()
        ):
            relative_path = path.removeprefix(root)
            partition_values = {
                column: unquote(value)
                for column, value in re.findall(r"/(source)=([^/]+)", relative_path)
            }
            with pq.ParquetFile(
                path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
            ) as file:
                for rows in file.iter_batches(
                    _ROWS_PER_BATCH, row_groups=[group_index], use_threads=False
                ):
                    constants = {
                        **partition_values,
                        "path": relative_path,
                        "has_seq": "seq" in rows.column_names,
                    }
                    arrays = {
                        field.name: pa.nulls(len(rows), field.type) for field in schema
                    }
                    arrays |= {
                        column: pa.repeat(value, len(rows))
                        for column, value in constants.items()
                    }
                    arrays["row_index"] = pa.array(
                        range(first_row, first_row := first_row + len(rows)), pa.int64()
                    )
                    for column in (
                        set(OBSERVATION_SCHEMA.names)
                        .intersection(rows.column_names)
                        .difference(partition_values)
                    ):
                        arrays |= _cast_arrow_column(
                            rows[column], schema.field(column), relative_path
                        )
                    yield pa.record_batch(arrays, schema)

    return row_groups.mapInArrow(read_row_groups, _RAW_ROW_SCHEMA)


def _cast_arrow_column(
    values: pa.Array, field: pa.Field, file_path: str
) -> dict[str, pa.Array]:
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_nested(values.type):
        json_strings = [
            json.dumps(value, default=str, ensure_ascii=False)
            for value in values.to_pylist()
        ]
        values = pc.if_else(
            values.is_valid(), pa.array(json_strings, pa.string()), None
        )
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        return {f"{field.name}_text": values.cast(pa.string())}
    if pa.types.is_timestamp(values.type):
        values = pc.floor_temporal(
            values.cast(pa.timestamp(values.type.unit)), unit="microsecond"
        )
    try:
        if pa.types.is_timestamp(field.type) and pa.types.is_integer(values.type):
            values = values.cast(pa.int64()).cast(pa.timestamp("s"))
        return {field.name: values.cast(field.type)}
    except pa.ArrowException as error:
        raise ValueError(
            f"Cannot keep a value of {field.name} in {file_path}: {error}"
        ) from None


def _conform_column(field: StructField) -> Column:
    text = F.col(f"{field.name}_text")
    candidates = [
        F.col(field.name),
        (
            exported_to_utc(text)
            if field.dataType == INSTANT
            else text.try_cast(field.dataType)
        ),
    ]
    error_message = F.format_string(
        f"Cannot keep a value of {field.name} in %s: %s", "path", text
    )
    candidates.append(F.when(text.isNotNull(), F.raise_error(error_message)))
    if field.name == "seq":
        # Files that predate `seq` get negative surrogate values, hashed from the file path and row index.
        candidates.append(
            F.when(
                ~F.col("has_seq"),
                F.xxhash64("path", "row_index").bitwiseOR(F.lit(-(2**63))),
            )
        )
    return F.coalesce(*candidates).alias(field.name)
