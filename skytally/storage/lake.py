"""The append-only history of observations, partitioned as `weather/source=S/dt=D/hour=H`."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skytally.functions.names import LAKE_FOLDER
from skytally.functions.times import date_text, hour_text
from skytally.schemas import LONG, OBSERVATION_SCHEMA, TEXT, schema_of
from skytally.session import configure
from skytally.sources.tables import empty_table, read_table
from skytally.storage import writes
from skytally.storage.files import Folder
from skytally.storage.tables import open_observation_table

PARTITION_COLUMNS = ("source", "dt", "hour")


def with_partition_columns(observations: DataFrame) -> DataFrame:
    """Add the string columns `dt` and `hour`, derived from UTC event time regardless of ingestion time."""
    return observations.withColumns(
        {"dt": date_text("obs_time_utc"), "hour": hour_text("obs_time_utc")}
    )


class Lake:
    """An append-only data lake under `root`. Rows are not deduplicated."""

    schema = StructType([*OBSERVATION_SCHEMA, *schema_of(dt=TEXT, hour=TEXT)])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{LAKE_FOLDER}"

    def append(self, observations: DataFrame) -> None:
        """Append observations as new files. An empty batch writes no data files."""
        writes.append(
            with_partition_columns(observations.select(*OBSERVATION_SCHEMA.names)),
            self.path,
            PARTITION_COLUMNS,
        )

    def append_once(self, observations: DataFrame, batch_id: str) -> list[str]:
        """Append a batch idempotently by `batch_id`, and return the paths of the batch's files."""
        return writes.append_once(
            with_partition_columns(observations.select(*OBSERVATION_SCHEMA.names)),
            self.path,
            batch_id,
            PARTITION_COLUMNS,
        )

    def append_batches(
        self, observations: DataFrame, one_file_per_partition: bool = False
    ) -> dict[str, list[str]]:
        """Idempotently append each batch identified by the `batch` column. The observations are read twice."""
        df = with_partition_columns(
            observations.select(*OBSERVATION_SCHEMA.names, writes.BATCH_COLUMN)
        )
        repartition_fn = (
            writes.one_file_each if one_file_per_partition else writes.balanced
        )
        return writes.append_batches(df, self.path, PARTITION_COLUMNS, repartition_fn)

    def read(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Read rows with `dt` and `hour` as strings. Partitions outside the UTC dates are pruned before listing."""
        return _read_partitions(self.spark, self.path, first_date, last_date)

    def read_files(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Read the data files, adding each row's `file_name` and zero-based `row_index` within that file."""
        return _scan(
            self.spark, self.path, first_date, last_date, file_name=TEXT, row_index=LONG
        )

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows observed in `[start, end)`, scanning only the matching hourly partitions."""
        if start.tzinfo is None or end.tzinfo is None:
            raise ValueError("Give the range as times with a zone.")
        first = start.astimezone(UTC)
        last = end.astimezone(UTC) - timedelta(microseconds=1)
        first_hour, last_hour = (f"{ts.date()} {ts.hour:02d}" for ts in (first, last))
        return (
            self.read(first.date(), last.date())
            .filter(F.concat_ws(" ", "dt", "hour").between(first_hour, last_hour))
            .filter(F.col("obs_time_utc").between(first, last))
        )


def _date_bounds(first_date: date | None, last_date: date | None) -> tuple[str, str]:
    return (first_date or date.min).isoformat(), (last_date or date.max).isoformat()


def _scan(
    spark: SparkSession,
    path: str,
    first_date: date | None,
    last_date: date | None,
    **metadata_columns: DataType,
) -> DataFrame:
    root, (first, last) = Folder(spark, path), _date_bounds(first_date, last_date)
    if first_date is None and last_date is None:
        paths = [root.path] if root.find("source=*") else []
    else:
        paths = [
            f"{root.path}/{day}"
            for day in root.find("source=*/dt=*")
            if first <= day.rpartition("=")[2] <= last
        ]
    if not paths:
        return empty_table(
            spark, StructType([*Lake.schema, *schema_of(**metadata_columns)])
        )
    df = (
        configure(spark)
        .read.schema(Lake.schema)
        .option("basePath", root.path)
        .parquet(*paths)
    )
    return df.selectExpr(
        *Lake.schema.names, *[f"_metadata.{name}" for name in metadata_columns]
    )


def _read_partitions(
    spark: SparkSession, path: str, first_date: date | None, last_date: date | None
) -> DataFrame:
    """Read the stored rows, plus those of any partition that an interrupted compaction has yet to restore."""
    df = _scan(spark, path, first_date, last_date)
    pending = writes.read_pending_rewrites(spark, path, Lake.schema)
    if pending is None:
        return df
    pending = pending.filter(F.col("dt").between(*_date_bounds(first_date, last_date)))
    return df.unionByName(pending.join(df, [*PARTITION_COLUMNS, "seq"], "left_anti"))


def read_observations(
    spark: SparkSession,
    path: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Read observations from a lake's `weather` directory, a keyed table or plain Parquet.

    The optional UTC date range prunes partitions before file listing. In plain Parquet, it skips row groups.
    """
    root, (first, last) = Folder(spark, path), _date_bounds(first_date, last_date)
    layouts = {
        name.partition("=")[0]
        for name in root.find("{source=*,dt=*,dt_hour=*,_rewrites}")
    }
    if "source" in layouts:
        return _read_partitions(spark, path, first_date, last_date).drop("dt", "hour")
    if layouts:
        table = open_observation_table(configure(spark), path)
        return table.read(
            [
                partition
                for partition in table.all_folders()
                if first <= partition[: len(last)] <= last
            ]
        )
    df = read_table(spark, path, OBSERVATION_SCHEMA)
    if first_date:
        df = df.filter(f"obs_time_utc >= TIMESTAMP '{first} 00:00:00Z'")
    return (
        df.filter(f"obs_time_utc <= TIMESTAMP '{last} 23:59:59.999999Z'")
        if last_date
        else df
    )
