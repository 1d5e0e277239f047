"""Edge cases of parsing, feed normalization, quality rules and dedup, on rows the tests build."""

import datetime as dt
import json

import pytest
from delaylake.operators import events, feeds, metrics, quality
from delaylake.sources.tables import FEED_SNAPSHOT_SCHEMA

BASE = {"station": "A", "delay_minutes": 3, "timestamp": 1767225600.9}


def _bronze_of(spark, bodies):
    df = spark.createDataFrame([(None if b is None else b.encode("utf-8"),) for b in bodies], "value binary")
    return [tuple(r) for r in events.bronze_events(df).collect()]


def _with(**changes):
    body = dict(BASE)
    body.update(changes)
    return json.dumps(body)


def test_valid_message(spark):
    [(station, delay, ts, event_time)] = _bronze_of(spark, [json.dumps(BASE)])
    assert (station, delay, ts) == ("A", 3, 1767225600.9)
    assert event_time == dt.datetime(2026, 1, 1, 0, 0)


@pytest.mark.parametrize(
    "body,station",
    [(_with(extra="x" * 1000), "A"), (_with(station=7), "7"), (_with(station=""), ""), (_with(station="  É "), "  É "),
     ("  " + json.dumps(BASE) + " \n\t", "A")],
)
def test_kept_variants(spark, body, station):
    [row] = _bronze_of(spark, [body])
    assert row[0] == station


@pytest.mark.parametrize("number", ["7.0", "1.50", "1e3", "-0.10", "12345678901234567890", "0.1E-2", "7"])
def test_station_number_keeps_its_text(spark, number):
    # Made up: other numbers stand behind the same name in a nested object and in a text.
    body = f'{{"x":{{"station": 5.5}},"note":"\\"station\\": 8.0","station" : {number} ,"delay_minutes":3,"timestamp":1.0}}'
    [row] = _bronze_of(spark, [body])
    assert row[0] == number


@pytest.mark.parametrize(
    "body",
    [
        '{"station":"A","delay_minutes":"3","timestamp":1.0}',
        '{"station":"A","delay_minutes":3.0,"timestamp":1.0}',
        '{"station":"A","delay_minutes":3000000000,"timestamp":1.0}',
        '{"station":"A","delay_minutes":3,"timestamp":"NaN"}',
        '{"station":"A","delay_minutes":3,"timestamp":"1.5"}',
        '{"station":true,"delay_minutes":3,"timestamp":1.0}',
        '{"station":{"a":1},"delay_minutes":3,"timestamp":1.0}',
        '{"payload":{"station":"A","delay_minutes":3,"timestamp":1.0}}',
        '[{"station":"A","delay_minutes":3,"timestamp":1.0}]',
        "{bad",
        "",
        "plain text",
        '{"station":"A","delay_minutes":3,"timestamp":1.0} trailing',
        None,
    ],
)
def test_dropped_variants(spark, body):
    assert _bronze_of(spark, [body]) == []


def test_event_time_edges(spark):
    rows = _bronze_of(spark, [_with(timestamp=-1.5), _with(timestamp=1e30), _with(timestamp=1772409600)])
    times = [r[3] for r in rows]
    assert times[0] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert times[1] is None
    assert times[2] == dt.datetime(2026, 3, 2, 0, 0)


def test_invalid_utf8_inside_a_string_is_replaced(spark):
    df = spark.createDataFrame([(b'{"station":"a\xffb","delay_minutes":1,"timestamp":2}',)], "value binary")
    [row] = events.bronze_events(df).collect()
    assert row["station"] == "a�b"


def test_reject_reasons_in_order(spark):
    bodies = [None, "{bad", '{"delay_minutes":1}', '{"station":"a","timestamp":1}', '{"station":"a","delay_minutes":1}',
              '{"station":"a","delay_minutes":1,"timestamp":"NaN"}', json.dumps(BASE)]
    ts = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [(i, ts, None if b is None else b.encode()) for i, b in enumerate(bodies)], "msg_id bigint, kafka_ts timestamp, value binary"
    )
    got = {r["msg_id"]: r["reason"] for r in events.message_rejects(df).collect()}
    assert got == {0: "not_object", 1: "not_object", 2: "no_station", 3: "no_delay", 4: "no_timestamp", 5: "no_timestamp"}
    assert set(got.values()) <= set(events.REJECT_REASONS)


def test_dedup_keeps_fractional_differences(spark):
    df = spark.createDataFrame([("a", 1, 1.1), ("a", 1, 1.1), ("a", 1, 1.2)], "station string, delay_minutes int, timestamp double")
    assert metrics.deduplicate(df).count() == 2
    assert metrics.dedup_whole_seconds(events.with_event_time(df)).count() == 1


def test_gold_mean_skips_nulls_count_does_not(spark):
    df = spark.createDataFrame([("s", 2), ("s", 4), ("s", None)], "station string, delay_minutes int")
    row = metrics.station_metrics(df).first()
    assert row["avg_delay"] == 3.0 and row["num_events"] == 3


def test_between_rule(spark):
    df = spark.createDataFrame([(-1,), (0,), (60,), (61,), (None,)], "delay_minutes int")
    report = {r["rule"]: r for r in quality.validate(df, [quality.expect_column("station"),
                                                          quality.expect_between("delay_minutes", 0, 60)]).collect()}
    between = report["between"]
    assert (between["success"], between["element_count"], between["null_count"], between["unexpected_count"]) == (
        False, 5, 1, 2)
    assert report["column_exists"]["success"] is False and between["suite_success"] is False
    passing = quality.validate(df, [quality.expect_between("delay_minutes", -5, 100)]).first()
    assert passing["success"] and passing["suite_success"]


# --- Feed entities encoded as real protobuf bytes ------------------------------------------


def _tu(eid, stops=(), trip_id="T1", route_id="R1", deleted=None, with_trip=True):
    def build(e):
        e.id = eid
        if deleted is not None:
            e.is_deleted = deleted
        tu = e.trip_update
        if with_trip:
            tu.trip.trip_id = trip_id
            tu.trip.route_id = route_id
        else:
            tu.SetInParent()
        for stop_id, arrival, departure in stops:
            s = tu.stop_time_update.add()
            s.stop_id = stop_id
            if arrival is not None:
                s.arrival.delay = arrival
            if departure is not None:
                s.departure.delay = departure
    return build


def _alert(eid, cause=None, effect=None):
    def build(e):
        e.id = eid
        e.alert.SetInParent()
        if cause is not None:
            e.alert.cause = cause
        if effect is not None:
            e.alert.effect = effect
    return build


def _vehicle(eid):
    def build(e):
        e.id = eid
        e.vehicle.timestamp = 5
    return build


def _events_from(spark, snapshots):
    fetched = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(i, kind, fetched, f"p{i}", content) for i, (kind, content) in enumerate(snapshots)]
    df = spark.createDataFrame(rows, FEED_SNAPSHOT_SCHEMA)
    return {r["entity_id"]: r.asDict() for r in feeds.normalize_feeds(df).collect()}


def _each(found):
    return [found.apply(i) for i in range(found.size())]


@pytest.mark.parametrize("body, whole", [
    ('{"station": "A", "delay_minutes": 1, "timestamp": 1.0}', True),
    ('{"station": "A}", "delay_minutes": 1, "timestamp": 1.0, "more": {"a": {}}}', True),
    ('{"station": "A", "delay_minutes": 1}{"station": "B"}', False),
    ('{"station": "A", "delay_minutes": 1} junk}', False),
    ("{'station': 'A', 'delay_minutes': 1, 'timestamp': 1.0}", False),
    ('{"station": "A", "delay_minutes": 1, "timestamp": NaN}', False),
])
def test_message_is_exactly_one_json_object(spark, body, whole):
    df = spark.createDataFrame([(body.encode(),)], "value binary")
    assert events.parse_events(df).first()["is_object"] is whole
