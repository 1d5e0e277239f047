"""Streaming feed normalization over landed snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.feeds import normalize_feeds
from delaylake.sinks.layers import append_stream


def normalize_feed_stream(
    snapshot_stream: DataFrame,
    events_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep_zero_delay: bool = False,
) -> StreamingQuery:
    """Normalize each newly landed snapshot exactly as the batch job does and append the events.

    Valid and violating events land in the ``valid=true`` and ``valid=false``
    partitions of ``events_path``; undecodable snapshots yield no events.
    """
    events = normalize_feeds(snapshot_stream, keep_zero_delay=keep_zero_delay)
    flagged = events.withColumn("valid", F.size("violations") == 0)
    return append_stream(flagged, events_path, checkpoint, trigger, partition_by=["valid"])
