"""Streaming publisher of five-field messages."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.plans.collection.messages import route_responses
from skytally.schemas import RESPONSE_SCHEMA
from skytally.sources.tables import stream_table
from skytally.sources.topics import open_topics
from skytally.streaming.runs import StreamRun


def start_publishing(
    spark: SparkSession, responses_path: str, topics: str, run: StreamRun
) -> StreamingQuery:
    """Publish a five-field message for each valid response as it arrives; route the rest to the reject topic."""
    responses_df = stream_table(
        spark, responses_path, RESPONSE_SCHEMA, run.source_options
    )
    return run.start(open_topics(topics).writer(route_responses(responses_df)))
