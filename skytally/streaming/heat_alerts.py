"""Heat alerts with hysteresis: they open at 32 degrees and clear only below 30.

Keyed state would route all messages for a high-volume city through one task, and a watermark would drop
messages from a lagging partition. Instead, messages are stored in a table, and each micro-batch recomputes
the alerts it can affect using `find_alerts`, which buckets by time to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.measures import is_plausible
from skytally.functions.times import MINUTE
from skytally.operators.joins import LookupTable
from skytally.operators.sequences import collapse_runs, time_slices
from skytally.schemas import DOUBLE, INSTANT, LONG, TEXT, schema_of
from skytally.session import cached
from skytally.storage.records import RecordTable
from skytally.storage.tables import KeyedTable, by_date, by_hour
from skytally.streaming.records import subscribe_to_messages, parse_on_time_messages
from skytally.streaming.runs import StreamRun

OPEN_THRESHOLD_C = 32.0
CLEAR_THRESHOLD_C = 30.0

_SLICE_DURATION = 15 * MINUTE
_MESSAGE_SCHEMA = schema_of(
    partition_no=LONG,
    log_offset=LONG,
    city=TEXT,
    event_time=INSTANT,
    temperature=DOUBLE,
)
_ALERT_SCHEMA = schema_of(
    city=TEXT, opened_at=INSTANT, cleared_at=INSTANT, peak_temperature=DOUBLE
)
_ALERT_KEY = ["opened_at", "city"]


def filter_threshold_messages(messages_df: DataFrame) -> DataFrame:
    """Keep messages that can open or clear an alert. Those between the thresholds affect neither state nor peak."""
    temperature = F.col("temperature")
    meets_threshold = is_plausible("temp_c", "temperature") & (
        (temperature >= OPEN_THRESHOLD_C) | (temperature < CLEAR_THRESHOLD_C)
    )
    return messages_df.filter(meets_threshold).select(*_MESSAGE_SCHEMA.names)


def find_alerts(threshold_messages_df: DataFrame) -> DataFrame:
    """Return one alert per run of consecutive messages at or above the open threshold in a city."""
    readings_df = threshold_messages_df.select(
        "city", "event_time", "temperature"
    ).distinct()
    flagged_df = time_slices(readings_df, "event_time", _SLICE_DURATION).withColumns(
        {
            "hot": F.col("temperature") >= OPEN_THRESHOLD_C,
            "peak_temperature": F.col("temperature"),
        }
    )
    runs_df = collapse_runs(
        flagged_df,
        ["city"],
        ["event_time", "temperature"],
        ["hot"],
        maxima=["peak_temperature"],
    )
    time_exprs = ["first.event_time AS opened_at", "next.event_time AS cleared_at"]
    return runs_df.filter("hot").selectExpr("city", *time_exprs, "peak_temperature")


class HeatAlerts:
    """The `alerts` and `messages` tables under `root`. A null peak marks an alert retracted by a late message."""

    def __init__(self, spark: SparkSession, root: str):
        hourly_spec = by_hour("event_time")
        self._messages = RecordTable(
            spark,
            f"{root}/messages",
            _MESSAGE_SCHEMA,
            hourly_spec,
            ["log_offset"],
            ["partition_no"],
        )
        self._alerts = KeyedTable(
            spark,
            f"{root}/alerts",
            _ALERT_SCHEMA,
            by_date("opened_at"),
            _ALERT_KEY,
            version=[],
        )

    def read(self) -> DataFrame:
        """Read all alerts except retracted ones; `cleared_at` is null for open alerts."""
        return self._alerts.read().filter("peak_temperature IS NOT NULL")

    def update(self, threshold_messages_df: DataFrame) -> None:
        """Store a batch of threshold messages and recompute alerts. Idempotent, even after a partial failure."""
        with cached(threshold_messages_df):
            if not self._messages.add_new(threshold_messages_df):
                return
            stored_df = self.read()
            with cached(
                _find_recompute_start(threshold_messages_df, stored_df)
            ) as start_times_df:
                min_partition = start_times_df.agg(
                    F.min(by_hour("since").value)
                ).first()[0]
                recent_df = self._messages.read(
                    [
                        hour
                        for hour in self._messages.stored_folders()
                        if hour >= min_partition
                    ]
                )
                start_lookup = LookupTable(start_times_df, ["city"])
                recomputed_df = find_alerts(
                    start_lookup.attach(recent_df, "inner").filter(
                        "event_time >= since"
                    )
                )
                existing_keys_df = (
                    start_lookup.attach(stored_df, "inner")
                    .filter("opened_at >= since")
                    .select(*_ALERT_KEY)
                )
                updates_df = (
                    recomputed_df.unionByName(
                        existing_keys_df, allowMissingColumns=True
                    )
                    .groupBy(*_ALERT_KEY)
                    .agg(
                        F.max("cleared_at").alias("cleared_at"),
                        F.max("peak_temperature").alias("peak_temperature"),
                    )
                )
                with cached(updates_df):
                    self._alerts.upsert(updates_df)


def _find_recompute_start(messages_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return `since` per city: its earliest message time, or the start of the alert active at that time."""
    earliest_df = messages_df.groupBy("city").agg(F.min("event_time").alias("since"))
    active_df = alerts_df.join(earliest_df, "city").filter(
        "opened_at < since AND coalesce(cleared_at >= since, true)"
    )
    return (
        earliest_df.union(active_df.select("city", "opened_at"))
        .groupBy("city")
        .agg(F.min("since").alias("since"))
    )


def start_heat_alerts(
    spark: SparkSession, records: str, alerts_root: str, run: StreamRun
) -> StreamingQuery:
    """Open and clear each city's heat alerts as messages arrive, revising them for late data."""
    alerts = HeatAlerts(spark, alerts_root)
    messages_df = filter_threshold_messages(
        parse_on_time_messages(subscribe_to_messages(spark, records, run))
    )
    return run.start(
        messages_df.writeStream.foreachBatch(
            lambda batch_df, _: alerts.update(batch_df)
        )
    )


def read_heat_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """Read all heat alerts, including open ones."""
    return HeatAlerts(spark, alerts_root).read()
