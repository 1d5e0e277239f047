"""A lake that stays in place: each refresh takes in what is new and rebuilds the layers where they are.

One folder holds the lake: ``bronze``, ``silver``, ``gold``, ``gold_before`` (gold as the refresh found it) and the
ingest's progress. Nothing else marks what was taken in, so the same ingest can also run on without end against a broker,
with refreshes beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.events import bronze_events
from delaylake.plans.station import LakePaths, refresh_lake
from delaylake.sinks.layers import overwrite_layer, path_exists
from delaylake.sources.event_stream import read_event_stream
from delaylake.sources.layers import batch_folders, read_layer
from delaylake.streaming.compacted_layer import CompactedLayer
from delaylake.streaming.station_ingest import ingest_bronze

GOLD_SCHEMA = "station string, avg_delay double, num_events bigint"


@dataclass
class StandingRefresh:
    """The silver quality report of one refresh, and each station's gold before and after it."""

    report: DataFrame
    changes: DataFrame


def ingest(
    spark: SparkSession, source: dict, lake: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Append the topic's new messages to the lake's bronze; runs on until stopped unless ``trigger`` says otherwise.

    ``source`` are options of ``read_event_stream``: a broker's, or a landing folder's. A lake that ``ingest_compacted``
    began stays one that can be compacted.
    """
    checkpoint, bronze = checkpoint or f"{lake}/_checkpoints/bronze", LakePaths.under(lake).bronze
    if batch_folders(spark, bronze):
        return CompactedLayer(spark, bronze).append(bronze_events(read_event_stream(spark, source)), checkpoint, trigger)
    return ingest_bronze(read_event_stream(spark, source), bronze, checkpoint, trigger)


def ingest_compacted(spark: SparkSession, source: dict, lake: str, minutes: float, trigger: dict | None = None) -> None:
    """Ingest like ``ingest`` until the stream ends, and merge bronze's small files every so many minutes and at the end."""
    layer = CompactedLayer(spark, LakePaths.under(lake).bronze)
    query = layer.append(bronze_events(read_event_stream(spark, source)), f"{lake}/_checkpoints/bronze", trigger)
    ended = False
    while not ended:
        ended = query.awaitTermination(max(1, int(minutes * 60)))
        layer.compact()


def refresh(spark: SparkSession, source: dict, lake: str, checkpoint: str | None = None) -> StandingRefresh:
    """Take in the messages that are new since the last refresh, then rebuild silver and gold from all of bronze."""
    ingest(spark, source, lake, checkpoint, {"availableNow": True}).awaitTermination()
    paths, before = LakePaths.under(lake), f"{lake}/gold_before"
    found = read_layer(spark, paths.gold) if path_exists(spark, paths.gold) else spark.createDataFrame([], GOLD_SCHEMA)
    overwrite_layer(found, before)
    result = refresh_lake(spark, paths)
    old = spark.read.schema(GOLD_SCHEMA).parquet(before).select(
        "station", F.col("avg_delay").alias("old_avg_delay"), F.col("num_events").alias("old_num_events"))
    changes = result.gold.join(old, "station", "left").select(
        "station", "old_avg_delay", "old_num_events", "avg_delay", "num_events")
    return StandingRefresh(result.report, changes)
