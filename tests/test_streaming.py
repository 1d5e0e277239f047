import json
import os
import tempfile
from collections import Counter

import pytest

from delaylake.operators.events import bronze_events
from delaylake.plans import stream_jobs as st
from delaylake.plans.feed_jobs import normalize_feeds
from delaylake.plans.model_jobs import PREDICT_STATION_DELAY_SQL
from delaylake.plans.station_jobs import BRONZE_STATION_EVENTS_SQL
from delaylake.sinks.layers import append_stream
from delaylake.sources.event_stream import read_event_stream
from delaylake.sources.tables import STATION_MESSAGE_SCHEMA
from delaylake.streaming.station_ingest import ingest_bronze
from tests.helpers import _norm_row, assert_matches_sql, assert_same_multiset, duck, spark_rows


def test_ingest_stream_equals_batch_bronze(spark, small):
    assert_matches_sql(st.ingest_station_stream(spark, small), BRONZE_STATION_EVENTS_SQL, small)


def test_bronze_preview_rows_come_from_bronze(spark, small):
    preview = spark_rows(st.bronze_preview(spark, small))
    assert len(preview) == 20
    _, bronze = duck(BRONZE_STATION_EVENTS_SQL, small)
    have = Counter(_norm_row(r, 6) for r in bronze)
    for row, n in Counter(_norm_row(r, 6) for r in preview).items():
        assert have[row] >= n


def test_feed_stream_equals_batch(spark, small):
    streamed = spark_rows(st.normalize_feed_stream(spark, small))
    batch = spark_rows(normalize_feeds(spark, small))
    assert_same_multiset(streamed, batch, context="feed stream")


def test_prediction_stream_equals_batch(spark, small):
    assert_matches_sql(st.predict_station_delay_stream(spark, small), PREDICT_STATION_DELAY_SQL, small)


def _land(spark, rows, folder):
    # Made-up broker records for the test: one valid body, one resend, odd ones that bronze drops.
    df = spark.createDataFrame(rows, STATION_MESSAGE_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def _record(i, body):
    import datetime as dt

    ts = dt.datetime(2026, 3, 2, 0, 0, i, tzinfo=dt.timezone.utc)
    return (i, "topic", 0, i, ts, None if body is None else body.encode("utf-8"))


def test_stream_restart_adds_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-restart-")
    landing, bronze, ckpt = (os.path.join(root, d) for d in ("landing", "bronze", "ckpt"))
    first = [
        _record(1, json.dumps({"station": "Éa", "delay_minutes": 3, "timestamp": 1772409600.5})),
        _record(2, json.dumps({"station": "Éa", "delay_minutes": 3, "timestamp": 1772409600.5})),
        _record(3, "{bad"),
        _record(4, None),
    ]
    second = [
        _record(5, json.dumps({"station": " b ", "delay_minutes": 61, "timestamp": -1.5})),
        _record(6, json.dumps({"station": "c", "delay_minutes": 3.0, "timestamp": 1.0})),
        _record(7, json.dumps({"station": "d", "delay_minutes": 1, "timestamp": 1e30})),
    ]
    _land(spark, first, landing)
    opts = {"format": "files", "path": landing}
    ingest_bronze(read_event_stream(spark, opts), bronze, ckpt, {"availableNow": True}).awaitTermination()
    assert spark.read.parquet(bronze).count() == 2
    _land(spark, second, landing)
    ingest_bronze(read_event_stream(spark, opts), bronze, ckpt, {"availableNow": True}).awaitTermination()
    got = spark_rows(spark.read.parquet(bronze))
    expected = spark_rows(bronze_events(spark.createDataFrame(first + second, STATION_MESSAGE_SCHEMA)))
    assert_same_multiset(got, expected, context="restart")
    assert len(got) == 4
    by_station = {r[0]: r for r in got}
    assert str(by_station[" b "][3]).startswith("1969-12-31 23:59:59") and by_station["d"][3] is None


def test_new_checkpoint_on_used_sink_is_refused(spark):
    root = tempfile.mkdtemp(prefix="stream-guard-")
    landing, bronze = os.path.join(root, "landing"), os.path.join(root, "bronze")
    _land(spark, [_record(1, json.dumps({"station": "a", "delay_minutes": 1, "timestamp": 1.0}))], landing)
    opts = {"format": "files", "path": landing}
    ingest_bronze(read_event_stream(spark, opts), bronze, os.path.join(root, "c1"), {"availableNow": True}).awaitTermination()
    with pytest.raises(ValueError):
        append_stream(bronze_events(read_event_stream(spark, opts)), bronze, os.path.join(root, "c2"))


def test_streams_over_tables_landed_as_folders(spark, small):
    folder = tempfile.mkdtemp(prefix="landed-folders-")
    for name in ("station_messages", "feed_snapshots", "prediction_requests"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    assert_matches_sql(st.ingest_station_stream(spark, folder), BRONZE_STATION_EVENTS_SQL, small)
    assert_same_multiset(spark_rows(st.normalize_feed_stream(spark, folder)),
                         spark_rows(normalize_feeds(spark, small)), context="feed folder stream")


def test_late_event_reaches_gold(spark):
    from delaylake.plans.station import LakePaths, refresh_lake

    root = tempfile.mkdtemp(prefix="late-event-")
    landing = os.path.join(root, "landing")
    paths = LakePaths.under(os.path.join(root, "lake"))
    ckpt = os.path.join(root, "ckpt")
    opts = {"format": "files", "path": landing}
    # Made-up records: an on-time event, then one whose own time is three days before its arrival.
    _land(spark, [_record(1, json.dumps({"station": "on-time", "delay_minutes": 4, "timestamp": 1772409600.0}))], landing)
    ingest_bronze(read_event_stream(spark, opts), paths.bronze, ckpt, {"availableNow": True}).awaitTermination()
    _land(spark, [_record(2, json.dumps({"station": "late", "delay_minutes": 9, "timestamp": 1772150400.0}))], landing)
    ingest_bronze(read_event_stream(spark, opts), paths.bronze, ckpt, {"availableNow": True}).awaitTermination()
    gold = {r["station"]: (r["avg_delay"], r["num_events"]) for r in refresh_lake(spark, paths).gold.collect()}
    assert gold == {"on-time": (4.0, 1), "late": (9.0, 1)}
