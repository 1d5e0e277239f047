import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from delaylake.operators import events, metrics
from delaylake.plans import station_jobs as sj
from delaylake.sinks.messages import encode_messages
from tests.helpers import assert_same_multiset, spark_rows

stations = st.text(min_size=0, max_size=12)
delays = st.integers(min_value=-(2**31), max_value=2**31 - 1)
stamps = st.floats(allow_nan=False, allow_infinity=False, width=64)
rows = st.lists(st.tuples(stations, delays, stamps), min_size=1, max_size=40)

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows)
def test_encode_then_parse_returns_the_fields(spark, data):
    df = spark.createDataFrame(data, "station string, delay_minutes int, timestamp double")
    msgs = encode_messages(df, events.STATION_FIELDS)
    parsed = events.parse_events(msgs.selectExpr("CAST(value AS BINARY) AS value"), keep=[])
    got = spark_rows(parsed, events.STATION_FIELDS)
    assert_same_multiset(got, data, places=12, context="round trip")


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "A", "a ", "é"]), st.integers(-3, 3),
                          st.sampled_from([1.0, 1.5, 2.0, -1.5])), min_size=1, max_size=30))
def test_dedup_idempotent_and_gold_counts_sum(spark, data):
    df = events.with_event_time(spark.createDataFrame(data, "station string, delay_minutes int, timestamp double"))
    once = metrics.deduplicate(df)
    twice = metrics.deduplicate(once)
    assert_same_multiset(spark_rows(once), spark_rows(twice), context="idempotent")
    assert once.count() == len(set(data))
    gold = metrics.station_metrics(once)
    assert sum(r["num_events"] for r in gold.collect()) == once.count()
    for r in gold.collect():
        vals = [d for s, d, _ in set(data) if s == r["station"]]
        assert math.isclose(r["avg_delay"], sum(vals) / len(vals))


def test_encoded_silver_parses_back(spark, small):
    silver = sj.silver_station_events(spark, small)
    msgs = sj.encode_station_messages(spark, small)
    assert msgs.where("key IS NOT NULL").count() == 0
    parsed = events.parse_events(msgs.selectExpr("CAST(value AS BINARY) AS value"), keep=[])
    assert_same_multiset(spark_rows(parsed, events.STATION_FIELDS), spark_rows(silver, events.STATION_FIELDS),
                         places=12, context="silver messages")


feed_event = st.tuples(
    st.sampled_from(["TRIP_UPDATE", "SERVICE_ALERT"]),
    st.sampled_from(["2026-03-02T08:00:00+00:00", "2026-03-02T08:59:59+00:00", "2026-03-02T09:00:00+00:00",
                     "2026-03-03T23:10:00+00:00"]),
    st.sampled_from([None, "R1", "R2", ""]),
    st.one_of(st.none(), st.integers(-600, 3600)),
)


@SLOW
@given(st.lists(feed_event, min_size=1, max_size=40))
def test_route_hour_features_match_brute_force(spark, data):
    from delaylake.operators.feeds import route_hour_features

    rows = [(kind, ts, route if kind == "TRIP_UPDATE" else None, delay if kind == "TRIP_UPDATE" else None)
            for kind, ts, route, delay in data]
    df = spark.createDataFrame(rows, "event_type string, feed_timestamp_utc string, route_id string, delay_seconds int")
    groups, alerts = {}, {}
    for kind, ts, route, delay in rows:
        date, hour = ts[:10], ts[11:13]
        if kind == "TRIP_UPDATE":
            groups.setdefault((date, hour, route), []).append(delay)
        else:
            alerts[(date, hour)] = alerts.get((date, hour), 0) + 1
    expected = []
    for (date, hour, route), delays in groups.items():
        vals = [d for d in delays if d is not None]
        expected.append((date, hour, route, sum(vals) / len(vals) if vals else None,
                         float(max(vals)) if vals else None, len(delays), alerts.get((date, hour), 0)))
    assert_same_multiset(spark_rows(route_hour_features(df)), expected, context="route hour")
