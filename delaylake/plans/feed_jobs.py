"""Feed-flow jobs over the landed ``feed_snapshots`` table.

Normalization decodes each snapshot once; jobs that aggregate events first
write the normalized events to the lake, so the Python decode never runs
twice and later stages read plain Parquet columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import disruptions, feeds, stop_delays
from delaylake.plans.workspace import run_folder
from delaylake.sinks.layers import overwrite_layer
from delaylake.sinks.messages import encode_messages, publish_events
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table

log = logging.getLogger(__name__)

EVENT_SCHEMA = (
    "event_type string, feed_timestamp_utc string, entity_id string, trip_id string, route_id string, "
    "stop_id string, delay_seconds int, cause string, effect string, raw string, violations array<string>"
)


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_snapshots")


def decode_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed snapshot with whether it decodes, its entity count and header time."""
    decoded = feeds.decode_feed(_snapshots(spark, data_dir))
    return decoded.select(
        "snapshot_id", "feed_kind", "fetched_at", "decoded", "entity_count", "header_timestamp"
    )


def feed_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per entity carrying the part its feed is read for."""
    entities = feeds.explode_entities(feeds.decode_feed(_snapshots(spark, data_dir)))
    return entities.select(
        "snapshot_id", F.col("entity_index").cast("int"), F.col("entity.id").alias("entity_id"), "part"
    )


def trip_update_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-update entities normalized into delay events (first stop's arrival delay only)."""
    entities = feeds.explode_entities(feeds.decode_feed(_snapshots(spark, data_dir)))
    return feeds.trip_update_events(entities).select(*feeds.EVENT_COLUMNS)


def service_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert entities normalized into alert events with cause and effect codes as text."""
    entities = feeds.explode_entities(feeds.decode_feed(_snapshots(spark, data_dir)))
    return feeds.service_alert_events(entities).select(*feeds.EVENT_COLUMNS)


def write_normalized_events(snapshots: DataFrame, events_path: str, keep_zero_delay: bool = False) -> None:
    """Normalize snapshots into one Parquet folder partitioned by ``valid``.

    Valid and violating events are kept apart as two partitions of one write,
    so the snapshots are decoded once.
    """
    events = feeds.normalize_feeds(snapshots, keep_zero_delay=keep_zero_delay)
    overwrite_layer(events.withColumn("valid", F.size("violations") == 0), events_path, partition_by=["valid"])


def read_events(spark: SparkSession, events_path: str, valid: bool | None = None) -> DataFrame:
    """Read normalized events back; ``valid`` selects one partition (pruned at the scan)."""
    df = spark.read.schema(EVENT_SCHEMA + ", valid boolean").parquet(events_path)
    if valid is not None:
        df = df.where(F.col("valid") == F.lit(valid))
    return df.drop("valid")


def _normalized(spark: SparkSession, data_dir: str, job: str, keep_zero_delay: bool = False) -> DataFrame:
    path = f"{run_folder(spark, job)}/events"
    write_normalized_events(_snapshots(spark, data_dir), path, keep_zero_delay)
    return read_events(spark, path)


def normalize_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip-update and alert events of every landed snapshot, each with its contract violations."""
    return _normalized(spark, data_dir, "normalize-feeds")


def publish_valid_events(spark: SparkSession, events_path: str, sink_options: dict) -> tuple[int, DataFrame]:
    """Publish the valid events of a normalized-events folder; (messages published, per-poll counts).

    The per-poll counts are one row per fetch time of the published events
    (``feed_timestamp_utc``, ``tu_events``, ``alert_events``, ``published``).
    """
    valid = read_events(spark, events_path, valid=True)
    published = publish_events(feed_messages(valid), sink_options)
    per_poll = valid.groupBy("feed_timestamp_utc").agg(
        F.count_if(F.col("event_type") == feeds.TRIP_UPDATE).alias("tu_events"),
        F.count_if(F.col("event_type") == feeds.SERVICE_ALERT).alias("alert_events"),
        F.count(F.lit(1)).alias("published"),
    )
    log.info("published %d feed events", published)
    return published, per_poll


def publish_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events as keyed JSON messages (key entity_id), written to a folder; returns the messages."""
    root = run_folder(spark, "publish-feeds")
    write_normalized_events(_snapshots(spark, data_dir), f"{root}/events")
    _, per_poll = publish_valid_events(spark, f"{root}/events", {"format": "files", "path": f"{root}/published"})
    overwrite_layer(per_poll, f"{root}/published_per_poll")
    return spark.read.schema("key string, value string").json(f"{root}/published")


def feed_messages(valid_events: DataFrame) -> DataFrame:
    """Encode events as messages: the ten event fields, with ``raw`` nested as a JSON object."""
    cols = [F.col(c) for c in feeds.EVENT_COLUMNS if c != "raw"] + [F.parse_json("raw").alias("raw")]
    return encode_messages(valid_events, cols, key="entity_id")


def feed_events_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events each poll publishes, by kind, for every poll with a decodable snapshot."""
    return feeds.events_per_poll(feeds.decode_feed(_snapshots(spark, data_dir)))


def build_route_hour_features(spark: SparkSession, data_dir: str, job: str, keep_zero_delay: bool) -> DataFrame:
    """Normalize the landed snapshots and aggregate them into route-hour features in one pass; write and read back."""
    root = run_folder(spark, job)
    events = feeds.normalize_feeds(_snapshots(spark, data_dir), keep_zero_delay=keep_zero_delay)
    features_path = f"{root}/route_hour_features"
    overwrite_layer(feeds.route_hour_features(events), features_path)
    return read_layer(spark, features_path)


def route_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-hour delay features (zero delays excluded), written to the lake and read back."""
    return build_route_hour_features(spark, data_dir, "route-hour", keep_zero_delay=False)


def route_hour_features_keep_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route-hour delay features where on-time (zero-delay) trips count in the mean and maximum."""
    return build_route_hour_features(spark, data_dir, "route-hour-keep-zero", keep_zero_delay=True)


def feed_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots that do not decode, with the decoder's error text, for re-fetching."""
    decoded = feeds.decode_feed(_snapshots(spark, data_dir))
    return decoded.where(~F.col("decoded")).select("snapshot_id", "feed_kind", "fetched_at", "decode_error")


def feed_event_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized events that fail the event contract, kept apart from the valid ones, with their violations."""
    path = f"{run_folder(spark, 'feed-violations')}/events"
    write_normalized_events(_snapshots(spark, data_dir), path)
    return read_events(spark, path, valid=False)


def publish_feed_changes(spark: SparkSession, data_dir: str, sink_options: dict | None = None) -> DataFrame:
    """Only the valid events that changed since the entity's previous poll, published as keyed JSON messages.

    ``sink_options`` names the broker and topic as for ``publish_events``; without them the messages go to a folder.
    Returns the published events; how many each poll publishes is written beside them.
    """
    root = run_folder(spark, "publish-changes")
    write_normalized_events(_snapshots(spark, data_dir), f"{root}/events")
    overwrite_layer(feeds.published_changes(read_events(spark, f"{root}/events", valid=True)), f"{root}/changes")
    changes = read_layer(spark, f"{root}/changes")
    sink = sink_options or {"format": "files", "path": f"{root}/published"}
    published = publish_events(feed_messages(feeds.with_raw_payload(changes)), sink)
    overwrite_layer(changes.groupBy("feed_timestamp_utc").agg(F.count(F.lit(1)).alias("published")), f"{root}/published_per_poll")
    log.info("published %d changed feed events; counts per poll in %s/published_per_poll", published, root)
    return changes


def trip_run_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train run across the polls that republish it: when it was seen, its latest known delay and its worst."""
    return feeds.trip_runs(feeds.explode_entities(feeds.decode_feed(_snapshots(spark, data_dir))))


def route_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's delays while a service alert names the route, beside its delays while none does."""
    return feeds.route_alert_impact(feeds.decode_feed(_snapshots(spark, data_dir)))


def stop_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trains lose or make up time: the mean delay gained between each pair of successive stops."""
    entities = feeds.explode_entities(feeds.decode_feed(_snapshots(spark, data_dir), all_stops=True))
    return stop_delays.delay_gains(stop_delays.latest_stop_delays(entities))


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When every service alert appeared and ended, and how many train runs it touched.

    The decoded feeds are written once, since alerts, polls and trip updates are each read from them.
    """
    path = f"{run_folder(spark, 'alert-lifetimes')}/decoded"
    overwrite_layer(feeds.decode_feed(_snapshots(spark, data_dir)), path)
    return disruptions.alert_lifetimes(read_layer(spark, path))
