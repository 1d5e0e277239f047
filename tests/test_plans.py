"""Plan shape: what Spark executes for the hot paths."""

import contextlib
import io
import re

from delaylake.operators import events, feeds, metrics, quality
from delaylake.plans import feed_jobs
from delaylake.plans import station as lake
from delaylake.plans.workspace import run_folder
from delaylake.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = re.compile(r"(BatchEvalPython|ArrowEvalPython|PythonMapInArrow|MapInArrow|MapInPandas|FlatMapGroupsInPandas)")


def test_bronze_parses_each_message_once_without_python(spark, small):
    plan = _plan(events.bronze_events(read_table(spark, small, "station_messages")))
    physical = plan.split("\n\n")[0]
    assert not PYTHON_NODES.search(plan)
    assert plan.count("from_json(") == 1, plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert "Generate" in physical


def test_gold_aggregates_before_the_shuffle(spark, small):
    paths = lake.LakePaths.under(run_folder(spark, "plan-gold"))
    lake.build_bronze(read_table(spark, small, "station_messages"), paths.bronze)
    lake.build_silver(spark, paths.bronze, paths.silver)
    silver = spark.read.parquet(paths.silver)
    plan = _plan(metrics.station_metrics(silver))
    assert "ReadSchema: struct<station:string,delay_minutes:int>" in plan
    assert re.search(r"partial_avg", plan) and re.search(r"partial_count", plan)
    dedup = _plan(metrics.deduplicate(spark.read.parquet(paths.bronze))).split("\n\n")[0]
    assert dedup.count("HashAggregate") == 2 and dedup.count("Exchange") == 1


def test_quality_suite_is_one_aggregate(spark):
    df = spark.createDataFrame([(1, "a"), (70, None)], "delay_minutes int, station string")
    rules = [quality.expect_column("station"), quality.expect_between("delay_minutes", 0, 60),
             quality.expect_between("delay_minutes", -5, 5)]
    aggregates = []
    original = df.agg

    def counting_agg(*cols):
        aggregates.append(cols)
        return original(*cols)

    df.agg = counting_agg
    quality.validate(df, rules)
    assert len(aggregates) == 1


def test_python_only_in_the_decode_step(spark, small):
    snapshots = read_table(spark, small, "feed_snapshots")
    plan = _plan(feeds.normalize_feeds(snapshots))
    assert len(PYTHON_NODES.findall(plan.split("\n\n")[0])) == 1
    assert "ReadSchema: struct<snapshot_id:bigint,feed_kind:string,fetched_at:timestamp,content:binary>" in plan


def test_route_hour_reads_only_needed_columns(spark, small):
    path = f"{run_folder(spark, 'plan-route-hour')}/events"
    feed_jobs.write_normalized_events(read_table(spark, small, "feed_snapshots"), path)
    plan = _plan(feeds.route_hour_features(feed_jobs.read_events(spark, path)))
    assert not PYTHON_NODES.search(plan)
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan):
        assert "raw" not in schema and "entity_id" not in schema


def test_features_straight_from_snapshots_decode_once(spark, small):
    plan = _plan(feeds.route_hour_features(feeds.normalize_feeds(read_table(spark, small, "feed_snapshots"))))
    assert len(PYTHON_NODES.findall(plan.split("\n\n")[0])) == 1
