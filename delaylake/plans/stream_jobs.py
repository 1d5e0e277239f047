"""Streaming jobs over the landed tables.

Each job reads a landed table as a file stream (the offline form of the topic
or landing folder; a table may be one file or a folder of files), drains it with a one-shot trigger, and returns the
sink folder read back. Progress lives in a checkpoint beside, not inside,
the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import models, quality
from delaylake.plans.feed_jobs import read_events
from delaylake.plans.model_jobs import gold_layer
from delaylake.plans.station_jobs import SILVER_STATION_EVENTS_SQL
from delaylake.plans.workspace import run_folder
from delaylake.sources.event_stream import read_event_stream
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table_stream, table_stream_location
from delaylake.streaming import live_delays
from delaylake.streaming.feed_stream import normalize_feed_stream as start_feed_stream
from delaylake.streaming.predictions import predict_stream
from delaylake.streaming.station_ingest import ingest_bronze

DRAIN = {"availableNow": True}


def stream_bronze(spark: SparkSession, data_dir: str, root: str) -> str:
    """Drain the landed topic records into a bronze folder; returns its path."""
    raw = read_event_stream(spark, {"format": "files", **table_stream_location(spark, data_dir, "station_messages")})
    bronze = f"{root}/bronze"
    query = ingest_bronze(raw, bronze, f"{root}/_checkpoints/bronze", DRAIN)
    query.awaitTermination()
    return bronze


def ingest_station_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze folder after the stream has consumed every landed topic record."""
    bronze = stream_bronze(spark, data_dir, run_folder(spark, "ingest-stream"))
    return read_layer(spark, bronze)


def live_station_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and event count per station and day after the stream has consumed every landed topic record."""
    root = run_folder(spark, "live-delays")
    raw = read_event_stream(spark, {"format": "files", **table_stream_location(spark, data_dir, "station_messages")})
    live_delays.live_station_delays(raw, f"{root}/days", f"{root}/_checkpoints/days", DRAIN).awaitTermination()
    return live_delays.read_live_delays(spark, f"{root}/days")


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rows of the whole streamed bronze folder, in no set order."""
    bronze = stream_bronze(spark, data_dir, run_folder(spark, "bronze-preview"))
    return quality.preview(read_layer(spark, bronze))


def normalize_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of the landed snapshots, normalized by the streaming job and read back."""
    root = run_folder(spark, "feed-stream")
    snapshots = read_table_stream(spark, data_dir, "feed_snapshots")
    query = start_feed_stream(snapshots, f"{root}/events", f"{root}/_checkpoints/events", DRAIN)
    query.awaitTermination()
    return read_events(spark, f"{root}/events")


def predict_station_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every streamed request, from the saved station model loaded once."""
    built = gold_layer(spark, data_dir, "predict-stream")
    gold, root = built.gold, built.root
    artifact = f"{root}/models/station_delay_model"
    models.save_model(models.fit_delay_model(gold), artifact)
    model = models.load_model(artifact)
    requests = read_table_stream(spark, data_dir, "prediction_requests")
    query = predict_stream(model, requests, f"{root}/predictions", f"{root}/_checkpoints/predictions", DRAIN)
    query.awaitTermination()
    return spark.read.schema("request_id bigint, num_events bigint, predicted_delay double").parquet(
        f"{root}/predictions"
    )


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

LIVE_STATION_DELAYS_SQL = f"""
SELECT station, timezone('UTC', event_time)::DATE AS event_day, avg(delay_minutes)::DOUBLE AS avg_delay,
       count(*) AS num_events
FROM ({SILVER_STATION_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL
"""
