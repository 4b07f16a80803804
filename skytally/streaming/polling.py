"""Continuous polling of the weather providers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.times import DAY, SECOND, to_micros, micros_between
from skytally.plans.collection.jobs import run_cycles
from skytally.plans.collection.requests import DEFAULT_CITY
from skytally.plans.collection.schedule import with_next_cycle
from skytally.schemas import COLLECTOR_RUN_SCHEMA, PROVIDER_SCHEMA, TABLE_SCHEMAS
from skytally.session import cached
from skytally.sources.http import Fetcher
from skytally.sources.tables import empty_table, load, read_table, table_path
from skytally.storage import writes
from skytally.storage.files import Folder
from skytally.streaming.runs import StreamRun, batch_name

_TICK_SEC = 1
# Reload the configuration this often even when no run is due.
_MAX_WAIT_SEC = 30


def start_polling(
    spark: SparkSession,
    runs_path: str,
    providers_path: str,
    landing_dir: str,
    fetcher: Fetcher,
    run: StreamRun,
    default_city: str = DEFAULT_CITY,
) -> StreamingQuery:
    """Poll the providers for every configured city at each run's interval, writing responses to `landing_dir`.

    The schedule is derived from the stored cycles, so it survives a restart, and the configuration can change
    while the job runs. Runs that are due together share one micro-batch, which blocks the next until it finishes.
    """
    idle_until = fetcher.clock()

    def poll_due_runs(tick_df: DataFrame, batch_id: int) -> None:
        nonlocal idle_until
        if (now := fetcher.clock()) < idle_until:
            return
        batch, runs_df = batch_name(tick_df, batch_id), read_table(
            spark, runs_path, COLLECTOR_RUN_SCHEMA
        )
        with cached(_load_schedule(runs_df, landing_dir, now)) as schedule_df:
            sec_until_due = F.min(micros_between(F.lit(now), "due_at")) / to_micros(
                SECOND
            )
            wait_sec = schedule_df.agg(
                F.least(sec_until_due, F.lit(_MAX_WAIT_SEC))
            ).first()[0]
            if not wait_sec or writes.is_batch_committed(
                spark, table_path(landing_dir, "poll_cycles"), batch
            ):
                due_df, providers_df = schedule_df.filter(
                    F.col("due_at") <= now
                ), read_table(spark, providers_path, PROVIDER_SCHEMA)
                run_cycles(
                    due_df,
                    runs_df,
                    providers_df,
                    landing_dir,
                    fetcher,
                    batch,
                    default_city,
                )
        idle_until = now + wait_sec * SECOND

    ticks_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return run.start(ticks_df.writeStream.foreachBatch(poll_due_runs), _TICK_SEC)


def _load_schedule(runs_df: DataFrame, landing_dir: str, now: datetime) -> DataFrame:
    """Compute each run's next cycle from recent history only, since a run with an older last cycle is due anyway."""
    spark = runs_df.sparkSession
    max_interval_sec = runs_df.agg(F.greatest(F.max("interval_sec"), F.lit(0))).first()[
        0
    ]

    def load_recent(table: str, time_col: str) -> DataFrame:
        if not Folder(spark, table_path(landing_dir, table)).exists():
            return empty_table(spark, TABLE_SCHEMAS[table])
        return load(spark, landing_dir, table).filter(
            F.col(time_col) >= now - max_interval_sec * SECOND - DAY
        )

    return with_next_cycle(
        runs_df,
        load_recent("poll_cycles", "started_at"),
        load_recent("provider_polls", "ingest_ts"),
        now,
    )
