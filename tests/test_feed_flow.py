import json

import pytest

from delaylake.plans import feed_jobs as fj
from tests.helpers import spark_rows


def _events_rows(df):
    rows = []
    for r in spark_rows(df, ["event_type", "feed_timestamp_utc", "entity_id", "trip_id", "route_id",
                             "stop_id", "delay_seconds", "cause", "effect", "raw"]):
        rows.append(r[:9] + (json.dumps(json.loads(r[9]), sort_keys=True),))
    return rows


@pytest.fixture(params=["small", "odd"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def test_event_violations_empty_on_clean_events(spark, small):
    assert fj.feed_event_violations(spark, small).count() == 0


def test_contract_checks_in_order(spark):
    from delaylake.operators.feeds import check_event_contract

    # Made-up events for the test: one clean, one breaking every check.
    rows = [
        ("TRIP_UPDATE", "2026-01-01T00:00:00+00:00", "abc", None, None, None, "5", None, None, '{"k": "v"}'),
        ("BUS", None, None, None, None, None, "1.5", None, None, "[1]"),
        ("SERVICE_ALERT", "yesterday", "", None, None, None, None, None, None, "{}"),
    ]
    df = spark.createDataFrame(
        rows,
        "event_type string, feed_timestamp_utc string, entity_id string, trip_id string, route_id string, "
        "stop_id string, delay_seconds string, cause string, effect string, raw string",
    )
    got = [r["violations"] for r in check_event_contract(df).collect()]
    assert got == [[], ["event_type", "feed_timestamp_utc", "entity_id", "raw", "delay_seconds"], []]


def test_union_events_keeps_duplicates(spark):
    from delaylake.operators.feeds import union_events

    a = spark.createDataFrame([("x", 1), ("x", 1)], "entity_id string, delay_seconds int")
    b = spark.createDataFrame([("y", "3")], "entity_id string, cause string")
    out = union_events(a, b)
    assert out.count() == 3 and set(out.columns) == {"entity_id", "delay_seconds", "cause"}
