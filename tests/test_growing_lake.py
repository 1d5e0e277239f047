"""A lake refreshed by what is new equals one rebuilt in full, whatever the order of refreshes."""

import os
import random

import pytest

from delaylake.operators.events import bronze_events
from delaylake.operators.metrics import deduplicate, station_metrics
from delaylake.plans.growing_lake import GrowingLake
from delaylake.sources.layers import BRONZE_SCHEMA
from delaylake.sources.tables import read_table
from tests.helpers import assert_same_multiset, spark_rows
from tests.test_standing_lake import DAY, land

# A fixed date well inside the dates that have a folder each.
START = 20_000.0 * DAY


def bronze(spark, events):
    return spark.createDataFrame(events, "station string, delay_minutes int, timestamp double").selectExpr(
        "*", "CASE WHEN abs(timestamp) < 1e11 THEN timestamp_seconds(cast(timestamp AS bigint)) END AS event_time")


def files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_equals_a_full_rebuild_in_any_order(spark, odd, tmp_path):
    rows = [tuple(r) for r in bronze_events(read_table(spark, odd, "station_messages")).collect()]
    rows += rows[:len(rows) // 3]
    random.Random(1).shuffle(rows)
    lake = GrowingLake(spark, str(tmp_path))
    for step in range(3):
        lake.add(spark.createDataFrame(rows[step::3], BRONZE_SCHEMA), step)
    silver = deduplicate(spark.createDataFrame(rows, BRONZE_SCHEMA))
    assert_same_multiset(spark_rows(lake.silver()), spark_rows(silver))
    assert_same_multiset(spark_rows(lake.gold()), spark_rows(station_metrics(silver)))


def test_a_repeated_step_counts_once(spark, tmp_path):
    lake = GrowingLake(spark, str(tmp_path))
    lake.add(bronze(spark, [("A", 1, START + 1.0)]), 0)
    second = bronze(spark, [("A", 1, START + 1.0), ("A", 4, START + 2.0), ("B", 2, 1e30), ("B", 2, -5.0)])
    for _ in range(2):
        lake.add(second, 1)
        assert sorted(spark_rows(lake.gold())) == [("A", 2.5, 2), ("B", 2.0, 2)]
    assert lake.silver().count() == 4


def test_a_step_that_broke_off_is_not_read(spark, tmp_path, monkeypatch):
    lake = GrowingLake(spark, str(tmp_path))
    lake.add(bronze(spark, [("A", 1, START + 1.0)]), 0)

    def fail(step):
        raise RuntimeError("stopped between silver and gold")

    with monkeypatch.context() as broken:
        broken.setattr(lake, "_sums", fail)
        with pytest.raises(RuntimeError):
            lake.add(bronze(spark, [("A", 3, START + 2.0)]), 1)
    assert lake.last_step() == 0 and lake.silver().count() == 1
    lake.add(bronze(spark, [("A", 3, START + 2.0)]), 1)
    assert spark_rows(lake.gold()) == [("A", 2.0, 2)] and lake.silver().count() == 2


def test_refreshes_write_only_what_is_new(spark, tmp_path):
    root, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    lake = GrowingLake(spark, root)
    source = land(spark, landing, [("A", 2, START + 1.0), ("A", 4, START + DAY), ("B", 90, START + 1.0)])
    first = lake.refresh(source)
    assert sorted(spark_rows(first.changes)) == [("A", None, None, 3.0, 2), ("B", None, None, 90.0, 1)]
    assert not first.report.first()["suite_success"]
    before = files(lake.silver_path)
    land(spark, landing, [("A", 2, START + 1.0), ("A", 6, START + DAY + 5), ("B", 90, START + 1.0)])
    second = lake.refresh(source)
    assert spark_rows(second.changes) == [("A", 3.0, 2, 4.0, 3)]
    assert second.report.first()["suite_success"]  # the late one of the first refresh is no news
    added = files(lake.silver_path) - before
    assert before < files(lake.silver_path) and all("day=2024-10-05" in f for f in added) and len(added) == 1
    assert lake.refresh(source).changes.isEmpty()
    assert sorted(spark_rows(spark.read.parquet(f"{root}/gold"))) == [("A", 4.0, 3), ("B", 90.0, 1)]


def test_only_touched_days_are_read(spark, tmp_path, monkeypatch):
    lake, read = GrowingLake(spark, str(tmp_path)), []
    lake.add(bronze(spark, [("A", 1, START + d * DAY) for d in range(5)]), 0)
    silver = lake._silver
    monkeypatch.setattr(lake, "_silver", lambda folders: read.extend(folders) or silver(folders))
    lake.add(bronze(spark, [("A", 1, START + 3 * DAY), ("A", 2, START + 3 * DAY)]), 1)
    assert {f.split("day=")[1][:10] for f in read} == {"2024-10-07"}
