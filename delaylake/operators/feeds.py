"""Realtime feed normalization: snapshots -> entities -> trip-update and alert events.

Decoding is the only Python step: ``mapInArrow`` runs the protobuf decoder
over Arrow batches of snapshot bytes inside the executors and emits nested
columns. Everything after it (explode, first-stop selection, empty-to-NULL,
JSON payloads, contract checks) is JVM-side column work, identical for a
batch table and a stream of landed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from delaylake.executors import ensure_importable
from delaylake.functions.timefmt import iso_seconds_offset

TRIP_FEED = "trip_updates"
ALERT_FEED = "service_alerts"
TRIP_UPDATE = "TRIP_UPDATE"
SERVICE_ALERT = "SERVICE_ALERT"
EVENT_TYPES = (TRIP_UPDATE, SERVICE_ALERT)


def _struct(**fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields.items()])


# What the feed jobs read of an entity: a trip update's descriptor and its first stop update (``stop_id`` and
# ``arrival_delay``), and an alert's codes with the routes it names.
_TRIP = dict(
    trip_id=StringType(), route_id=StringType(), start_date=StringType(), stop_id=StringType(), arrival_delay=IntegerType())
_STOPS = ArrayType(_struct(stop_sequence=LongType(), stop_id=StringType(), arrival_delay=IntegerType()))


def _decoded_schema(**more_of_a_trip) -> StructType:
    """Decoded snapshot: identity columns, decode outcome, header fields and nested entities."""
    entity = _struct(
        id=StringType(),
        trip_update=_struct(**_TRIP, **more_of_a_trip),
        alert=_struct(cause=IntegerType(), effect=IntegerType(), route_ids=ArrayType(StringType())),
    )
    return _struct(
        snapshot_id=LongType(),
        feed_kind=StringType(),
        fetched_at=TimestampType(),
        decoded=BooleanType(),
        decode_error=StringType(),
        header_version=StringType(),
        header_timestamp=LongType(),
        entity_count=IntegerType(),
        entity=ArrayType(entity),
    )


DECODED_FEED_SCHEMA = _decoded_schema()

_PASS_THROUGH = ("snapshot_id", "feed_kind", "fetched_at")

EVENT_COLUMNS = [
    "event_type", "feed_timestamp_utc", "entity_id", "trip_id", "route_id", "stop_id",
    "delay_seconds", "cause", "effect", "raw",
]

# Rows decoded per Arrow slice: bounds the Python memory held for large snapshots.
DECODE_SLICE_ROWS = 256


def _decode_batches(batches, require_trip_descriptor: bool = False, schema: StructType = DECODED_FEED_SCHEMA):
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    from delaylake.functions.gtfs_realtime import decode_to_arrow

    arrow_schema = to_arrow_schema(schema)
    decoded_types = {f.name: f.type for f in arrow_schema if f.name not in _PASS_THROUGH}
    for batch in batches:
        for start in range(0, batch.num_rows, DECODE_SLICE_ROWS):
            part = batch.slice(start, DECODE_SLICE_ROWS)
            decoded = decode_to_arrow(part.column(3).to_pylist(), decoded_types, require_trip_descriptor)
            arrays = [
                part.column(i).cast(field.type) if field.name in _PASS_THROUGH else decoded[field.name]
                for i, field in enumerate(arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def decode_feed(snapshots: DataFrame, require_trip_descriptor: bool = False, all_stops: bool = False) -> DataFrame:
    """Decode every snapshot's bytes into nested feed columns, flagging those that fail.

    Output: ``snapshot_id, feed_kind, fetched_at`` as given; ``decoded``;
    ``decode_error``; ``header_version``; ``header_timestamp`` (epoch seconds);
    ``entity_count``; ``entity`` (array of entity structs, unset parts NULL).
    A snapshot that does not decode keeps its row with ``decoded = false``.
    Required fields are the feed header, its version and every entity id;
    ``require_trip_descriptor`` adds a trip update's trip descriptor.
    ``all_stops`` adds the array ``stops`` of all stop updates to each trip update.
    """
    ensure_importable(snapshots.sparkSession)
    cols = snapshots.select(*_PASS_THROUGH, "content")
    strict = bool(require_trip_descriptor)
    schema = _decoded_schema(stops=_STOPS) if all_stops else DECODED_FEED_SCHEMA
    return cols.mapInArrow(lambda batches: _decode_batches(batches, strict, schema), schema)


def explode_entities(feeds: DataFrame) -> DataFrame:
    """One row per entity carrying the part its feed is read for.

    Trip-update snapshots give their entities with a trip update, alert
    snapshots those with an alert; vehicle-only entities and the other kind's
    parts give no row. ``entity_index`` is the position among all entities
    of the snapshot; whether an entity is marked deleted is not read.
    """
    exploded = feeds.where(F.col("decoded")).select(
        *_PASS_THROUGH, F.posexplode("entity").alias("entity_index", "entity")
    )
    part = F.when(
        (F.col("feed_kind") == TRIP_FEED) & F.col("entity.trip_update").isNotNull(), F.lit("trip_update")
    ).when((F.col("feed_kind") == ALERT_FEED) & F.col("entity.alert").isNotNull(), F.lit("alert"))
    return exploded.withColumn("part", part).where(F.col("part").isNotNull())


def json_payload(*cols: str) -> Column:
    """JSON object text of the named columns, NULL values written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def with_feed_timestamp(df: DataFrame, fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``feed_timestamp_utc``: the fetch time (never the header time) as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return df.withColumn("feed_timestamp_utc", iso_seconds_offset(F.col(fetched_at)))


def with_raw_payload(events: DataFrame) -> DataFrame:
    """Add ``raw``: the extracted fields as a JSON object, NULLs kept.

    Trip updates carry trip, route, stop and delay; alerts carry cause and
    effect. It is not the whole entity.
    """
    trip_raw = json_payload("trip_id", "route_id", "stop_id", "delay_seconds")
    alert_raw = json_payload("cause", "effect")
    return events.withColumn(
        "raw", F.when(F.col("event_type") == TRIP_UPDATE, trip_raw).when(F.col("event_type") == SERVICE_ALERT, alert_raw)
    )


def feed_events(entities: DataFrame, keep_zero_delay: bool = False) -> DataFrame:
    """Trip-update and alert entities to events in one projection (one decode feeds both kinds).

    A trip update uses only its first stop update, and only that update's
    arrival delay: a delay of 0 becomes NULL unless ``keep_zero_delay``;
    negative delays stay; departures and later stops are ignored. Empty trip,
    route and stop ids become NULL. An alert carries its cause and effect enum
    numbers as text. Every event is stamped with the snapshot's fetch time, not
    the header time.
    """
    is_trip = F.col("part") == "trip_update"
    is_alert = F.col("part") == "alert"
    tu = F.col("entity.trip_update")
    alert = F.col("entity.alert")
    arrival_delay = tu["arrival_delay"]
    delay = arrival_delay if keep_zero_delay else F.when(arrival_delay != 0, arrival_delay)
    events = with_feed_timestamp(entities.where(is_trip | is_alert)).select(
        F.when(is_trip, F.lit(TRIP_UPDATE)).otherwise(F.lit(SERVICE_ALERT)).alias("event_type"),
        "feed_timestamp_utc",
        F.col("entity.id").alias("entity_id"),
        F.when(is_trip, F.nullif(tu["trip_id"], F.lit(""))).alias("trip_id"),
        F.when(is_trip, F.nullif(tu["route_id"], F.lit(""))).alias("route_id"),
        F.when(is_trip, F.nullif(tu["stop_id"], F.lit(""))).alias("stop_id"),
        F.when(is_trip, delay).cast("int").alias("delay_seconds"),
        F.when(is_alert, alert["cause"].cast("string")).alias("cause"),
        F.when(is_alert, alert["effect"].cast("string")).alias("effect"),
    )
    return with_raw_payload(events)


def trip_update_events(entities: DataFrame, keep_zero_delay: bool = False) -> DataFrame:
    """One TRIP_UPDATE event per trip-update entity (first stop's arrival delay only)."""
    return feed_events(entities.where(F.col("part") == "trip_update"), keep_zero_delay)


def service_alert_events(entities: DataFrame) -> DataFrame:
    """One SERVICE_ALERT event per alert entity; cause and effect are enum numbers as text."""
    return feed_events(entities.where(F.col("part") == "alert"))


def union_events(*frames: DataFrame) -> DataFrame:
    """Concatenate event frames by column name; duplicates are kept.

    For frames read separately (say, trip and alert events landed by two
    jobs). Events of one snapshot table come from ``feed_events`` in a single
    pass instead, so the decode is not repeated per kind.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def check_event_contract(events: DataFrame) -> DataFrame:
    """Add ``violations``: the failed checks of each event, in a fixed order, empty when it passes.

    Checks: a known event_type; a non-NULL feed_timestamp_utc (its format is
    not checked); a non-NULL entity_id (empty passes); raw holding a JSON
    object; delay_seconds an integer or NULL.
    """
    delay_type = dict(events.dtypes).get("delay_seconds", "int")
    if delay_type in ("int", "bigint", "smallint", "tinyint"):
        bad_delay = F.lit(False)
    else:
        d = F.col("delay_seconds")
        as_int = d.try_cast("int")
        bad_delay = d.isNotNull() & (as_int.isNull() | (as_int.cast("double") != d.try_cast("double")))
    raw_is_object = F.json_object_keys(F.col("raw")).isNotNull()
    checks = [
        (~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), "event_type"),
        (F.col("feed_timestamp_utc").isNull(), "feed_timestamp_utc"),
        (F.col("entity_id").isNull(), "entity_id"),
        (~F.coalesce(raw_is_object, F.lit(False)), "raw"),
        (bad_delay, "delay_seconds"),
    ]
    violations = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return events.withColumn("violations", violations)


def normalize_feeds(
    snapshots: DataFrame, keep_zero_delay: bool = False, require_trip_descriptor: bool = False
) -> DataFrame:
    """Snapshots to checked events: decode once, explode, normalize both kinds, contract check."""
    entities = explode_entities(decode_feed(snapshots, require_trip_descriptor))
    return check_event_contract(feed_events(entities, keep_zero_delay=keep_zero_delay).select(*EVENT_COLUMNS))


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, violating) events by whether ``violations`` is empty."""
    ok = F.size("violations") == 0
    return events.where(ok), events.where(~ok)


def events_per_poll(feeds: DataFrame) -> DataFrame:
    """Events each poll publishes by kind, from decoded snapshots without exploding them.

    One row per fetch time among decodable snapshots; counts may be 0.
    """
    is_trip = F.col("feed_kind") == TRIP_FEED
    is_alert = F.col("feed_kind") == ALERT_FEED
    tu = F.when(is_trip, F.size(F.filter("entity", lambda e: e["trip_update"].isNotNull()))).otherwise(0)
    al = F.when(is_alert, F.size(F.filter("entity", lambda e: e["alert"].isNotNull()))).otherwise(0)
    per_snapshot = feeds.where(F.col("decoded")).select("fetched_at", tu.alias("tu"), al.alias("al"))
    return (
        per_snapshot.groupBy("fetched_at")
        .agg(F.sum("tu").cast("bigint").alias("tu_events"), F.sum("al").cast("bigint").alias("alert_events"))
        .withColumn("published", F.col("tu_events") + F.col("alert_events"))
    )


def published_changes(events: DataFrame) -> DataFrame:
    """Events that tell something new: all but those repeating what their entity's previous poll said.

    An entity is one ``event_type`` and ``entity_id``. Its event at one poll repeats the previous poll that had events of
    the entity if one of those equals it in every other column but the time. Events equal in every column count once, so
    files landed twice and entities repeated in a snapshot change nothing.

    Times, not events, are looked up per entity: one row for each poll that had the entity, however many events it gave.
    """
    entity, at = ["event_type", "entity_id"], "feed_timestamp_utc"
    columns = [c for c in EVENT_COLUMNS if c != "raw"]
    said = [c for c in columns if c != at]
    events = events.select(*columns).distinct()
    polls = events.select(*entity, at).distinct().withColumn(
        "_entity_before", F.lag(at).over(Window.partitionBy(*entity).orderBy(at)))
    repeats = events.withColumn("_same_before", F.lag(at).over(Window.partitionBy(*said).orderBy(at)))
    return (
        repeats.join(polls, [*entity, at])
        .where(F.col("_same_before").isNull() | (F.col("_same_before") != F.col("_entity_before")))
        .select(*columns)
    )


def trip_runs(entities: DataFrame) -> DataFrame:
    """One row per train run (``trip_id`` and ``start_date``) over all polls that carry it.

    Updates without a trip id belong to no run; an empty start date is NULL, a value of its own. The last delay and route
    are those of the latest poll that has one; within a poll the largest delay and the last route in code-point order win.
    """
    update = F.col("entity.trip_update")
    seen = entities.where(F.col("part") == "trip_update").select(
        update["trip_id"].alias("trip_id"),
        F.nullif(update["start_date"], F.lit("")).alias("start_date"),
        F.nullif(update["route_id"], F.lit("")).alias("route_id"),
        update["arrival_delay"].alias("delay"),
        "fetched_at",
    ).where("trip_id != ''")

    def latest(name: str):
        return F.max(F.when(F.col(name).isNotNull(), F.struct("fetched_at", name)))[name]

    return seen.groupBy("trip_id", "start_date").agg(
        latest("route_id").alias("route_id"),
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        F.count_distinct("fetched_at").alias("polls"),
        latest("delay").alias("last_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def route_alert_impact(feeds: DataFrame) -> DataFrame:
    """Each route's delays in polls where a service alert names it, beside its delays in the other polls.

    Only polls with a decodable alert snapshot count, since without one it is unknown whether an alert was out. One read
    of the decoded snapshots, no join: updates and alerts are summed up per poll and route, then per route.
    """
    is_trip, is_alert = F.col("feed_kind") == TRIP_FEED, F.col("feed_kind") == ALERT_FEED
    found = "struct<route_id:string,delay:int,named:boolean>"
    updates = F.transform("entity", lambda e: F.struct(
        e["trip_update"]["route_id"].alias("route_id"), e["trip_update"]["arrival_delay"].alias("delay"),
        F.lit(False).alias("named")).cast(found))
    updates = F.filter(updates, lambda u: (u["route_id"] != "") & u["delay"].isNotNull())
    routes = F.array_distinct(F.flatten(F.transform("entity", lambda e: F.coalesce(e["alert"]["route_ids"], F.array().cast("array<string>")))))
    # The row without a route says that the poll has an alert snapshot.
    alerts = F.transform(F.concat(routes, F.array(F.lit(None).cast("string"))), lambda r: F.struct(
        r.alias("route_id"), F.lit(None).cast("int").alias("delay"), F.lit(True).alias("named")).cast(found))
    rows = feeds.where(F.col("decoded")).select(
        "fetched_at", F.inline(F.when(is_trip, updates).when(is_alert, alerts)))
    per_poll = rows.groupBy("fetched_at", "route_id").agg(
        F.count("delay").alias("n"), F.sum("delay").alias("total"), F.max("named").alias("named"))
    poll = Window.partitionBy("fetched_at")
    per_poll = per_poll.withColumn("alerts_known", F.max(F.col("route_id").isNull()).over(poll)).where("alerts_known AND n > 0")
    named = F.col("named")

    def split(rows):
        n = F.sum(F.when(rows, F.col("n")).otherwise(0))
        return n, F.try_divide(F.sum(F.when(rows, F.col("total"))).cast("double"), n)

    (alert_n, alert_mean), (other_n, other_mean) = split(named), split(~named)
    return per_poll.groupBy("route_id").agg(
        alert_n.alias("alert_updates"), alert_mean.alias("alert_avg_delay_seconds"),
        other_n.alias("other_updates"), other_mean.alias("other_avg_delay_seconds"),
    )


def route_hour_features(events: DataFrame) -> DataFrame:
    """Route-hour delay features from normalized events.

    TRIP_UPDATE rows are grouped by UTC date and two-digit hour of
    feed_timestamp_utc and by route_id (NULL is its own group): mean and
    maximum of the non-NULL delays, and the row count. ``alerts_count`` is the
    number of SERVICE_ALERT rows in that hour network-wide (0 if none); it is
    repeated on every route of the hour. Hours with only alerts give no row.

    One pass over the events: a single aggregate keyed by hour, kind and route
    (map-side partial aggregation absorbs a hot route), then a window over
    each hour's aggregated rows, at most one per route plus one for alerts,
    attaches the hour's alert count. No join, and the input is read once.
    """
    ts = F.col("feed_timestamp_utc")
    is_alert = F.col("event_type") == SERVICE_ALERT
    keyed = events.where(F.col("event_type").isin(*EVENT_TYPES)).select(
        F.substring(ts, 1, 10).alias("event_date"),
        F.substring(ts, 12, 2).alias("event_hour"),
        is_alert.alias("is_alert"),
        F.when(~is_alert, F.col("route_id")).alias("route_id"),
        "delay_seconds",
    )
    grouped = keyed.groupBy("event_date", "event_hour", "is_alert", "route_id").agg(
        F.avg("delay_seconds").cast("double").alias("avg_delay_seconds"),
        F.max("delay_seconds").cast("double").alias("max_delay_seconds"),
        F.count(F.lit(1)).alias("rows"),
    )
    hour = Window.partitionBy("event_date", "event_hour")
    alerts_in_hour = F.sum(F.when(F.col("is_alert"), F.col("rows")).otherwise(F.lit(0))).over(hour)
    return (
        grouped.withColumn("alerts_count", alerts_in_hour.cast("bigint"))
        .where(~F.col("is_alert"))
        .select(
            "event_date", "event_hour", "route_id", "avg_delay_seconds", "max_delay_seconds",
            F.col("rows").alias("tu_events"), "alerts_count",
        )
    )
