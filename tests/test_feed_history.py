"""Jobs that compare polls with each other, against plain Python over the same messages."""

import pytest

from delaylake.operators.feeds import published_changes, route_alert_impact, trip_runs
from delaylake.plans import feed_jobs as fj


@pytest.fixture(params=["small", "odd"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def first_delay(update):
    stops = update.stop_time_update
    return stops[0].arrival.delay if stops and stops[0].HasField("arrival") and stops[0].arrival.HasField("delay") else None


def test_an_event_that_returns_unchanged_is_no_change(spark):
    columns = "event_type string, feed_timestamp_utc string, entity_id string, trip_id string, route_id string, " \
              "stop_id string, delay_seconds int, cause string, effect string"
    # Made up for the test: entity "a" misses a poll, changes, and changes back.
    rows = [("TRIP_UPDATE", at, entity, "t", None, None, delay, None, None) for at, entity, delay in [
        ("1", "a", 5), ("2", "b", 1), ("3", "a", 5), ("3", "a", 5), ("4", "a", 6), ("5", "a", 5)]]
    found = published_changes(spark.createDataFrame(rows, columns))
    assert sorted((r.feed_timestamp_utc, r.entity_id) for r in found.collect()) == [("1", "a"), ("2", "b"), ("4", "a"), ("5", "a")]


def _utc(row):
    """Instants as epoch seconds, whatever time zone they are held in."""
    return tuple(v.timestamp() if hasattr(v, "timestamp") else v for v in row)


def test_no_snapshots(spark, small):
    none = fj._snapshots(spark, small).where("false")
    decoded = fj.feeds.decode_feed(none)
    assert trip_runs(fj.feeds.explode_entities(decoded)).count() == 0
    assert route_alert_impact(decoded).count() == 0
