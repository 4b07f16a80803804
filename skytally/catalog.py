"""Registry of jobs and queries that can be run by name. Jobs take data locations; queries take a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from skytally.plans.analytics import queries as analytics
from skytally.plans.analytics.summaries import build_hourly_table
from skytally.plans.collection import jobs as collection_jobs
from skytally.plans.collection import queries as collection
from skytally.plans.forecasting import profiles, rain, temperature
from skytally.plans.forecasting import queries as forecasting
from skytally.plans.ingestion import jobs as ingestion_jobs
from skytally.plans.ingestion import queries as ingestion
from skytally.plans.maintenance import (
    compaction,
    daily_summary,
    history,
    migration,
    reconciliation,
)
from skytally.plans.maintenance import queries as maintenance
from skytally.plans.monitoring import queries as monitoring
from skytally.plans.monitoring.quality import check_quality
from skytally.plans.spatial import queries as spatial
from skytally.streaming import (
    board,
    disagreement,
    heat_alerts,
    hourly,
    rain_episodes,
    record_tables,
    windows,
)
from skytally.streaming import queries as streaming
from skytally.streaming.ingestion import start_ingestion
from skytally.streaming.polling import start_polling
from skytally.streaming.publishing import start_publishing

JOBS: dict[str, Callable] = {
    "collect": collection_jobs.collect_responses,
    "publish-messages": collection_jobs.publish_messages,
    "publish-raw": collection_jobs.publish_raw_payloads,
    "snapshot": collection_jobs.update_snapshots,
    "ingest": ingestion_jobs.ingest_polls,
    "archive": ingestion_jobs.archive_polls,
    "archive-hours": ingestion_jobs.archive_hours,
    "backfill": ingestion_jobs.backfill_exports,
    "merge": ingestion_jobs.merge_observations,
    "compact-table": ingestion_jobs.compact_table,
    "quarantine": ingestion_jobs.quarantine_polls,
    "audit-cycles": ingestion_jobs.audit_cycles,
    "read-window": history.read_window,
    "compact": compaction.compact,
    "migrate": migration.migrate,
    "reconcile": reconciliation.reconcile,
    "repair": reconciliation.repair_lake,
    "refresh-summary": daily_summary.refresh_summary,
    "build-hourly": build_hourly_table,
    "check-quality": check_quality,
    "train-temperature": temperature.train_temperature_model,
    "score-temperature": temperature.score_temperatures,
    "train-rain": rain.train_rain_model,
    "score-rain": rain.score_rain,
    "train-profiles": profiles.train_profile_model,
    "stream-collect": start_polling,
    "stream-ingest": start_ingestion,
    "stream-publish": start_publishing,
    "stream-archive": record_tables.start_archiving,
    "stream-hourly": hourly.start_hourly_totals,
    "stream-windows": windows.start_windows,
    "stream-board": board.start_board,
    "stream-heat-alerts": heat_alerts.start_heat_alerts,
    "stream-rain-episodes": rain_episodes.start_rain_episodes,
    "stream-disagreements": disagreement.start_disagreement_watch,
    "stream-unusual": record_tables.start_unusual_watch,
    "stream-forecasts": record_tables.start_forecasting,
    "list-hourly": hourly.read_hourly_totals,
    "list-windows": windows.read_windows,
    "list-disagreements": disagreement.read_disagreements,
    "list-heat-alerts": heat_alerts.read_heat_alerts,
    "list-rain-episodes": rain_episodes.read_rain_episodes,
}


def _public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES: dict[str, Callable] = {
    name: query
    for module in (
        collection,
        ingestion,
        maintenance,
        monitoring,
        analytics,
        spatial,
        forecasting,
        streaming,
    )
    for name, query in _public_functions(module).items()
}
