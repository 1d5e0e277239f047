"""Streaming bronze ingest of the station-delay topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.events import bronze_events
from delaylake.sinks.layers import append_stream


def ingest_bronze(
    raw_stream: DataFrame, bronze_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse, drop incomplete events, add event time and append to bronze each micro-batch.

    Stateless: no watermark, so late events are appended like any other and
    counted by the next full refresh.
    """
    return append_stream(bronze_events(raw_stream), bronze_path, checkpoint, trigger, query_name=None)
