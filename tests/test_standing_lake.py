"""Jobs on a lake, a warehouse and files that stay in place between runs."""

import datetime as dt
import json

import pytest

from delaylake import cli
from delaylake.operators.metrics import main_spellings
from delaylake.plans import station_jobs, stream_jobs
from delaylake.plans.standing_lake import ingest_compacted, refresh
from delaylake.sources.tables import STATION_MESSAGE_SCHEMA
from delaylake.streaming.live_delays import live_station_delays, read_live_delays
from tests.helpers import assert_matches_sql, spark_rows

DAY = 86400


def land(spark, folder, events):
    """Topic records made up for the test, appended to a landing folder."""
    arrived = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, "t", 0, i, arrived, bytearray(json.dumps(dict(zip(("station", "delay_minutes", "timestamp"), e))), "utf-8"))
            for i, e in enumerate(events)]
    spark.createDataFrame(rows, STATION_MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return {"format": "files", "path": folder}


def test_two_refreshes_of_one_lake(spark, tmp_path):
    lake, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    source = land(spark, landing, [("A", 2, 1.0), ("A", 4, 2.0)])
    first = refresh(spark, source, lake)
    assert spark_rows(first.changes) == [("A", None, None, 3.0, 2)]
    # A resent message, a new one, and a new station.
    land(spark, landing, [("A", 2, 1.0), ("A", 6, 3.0), ("B", 1, 1.0)])
    second = refresh(spark, source, lake)
    assert sorted(spark_rows(second.changes)) == [("A", 3.0, 2, 4.0, 3), ("B", None, None, 1.0, 1)]
    assert second.report.first()["suite_success"]
    again = refresh(spark, source, lake)
    assert sorted(spark_rows(again.changes)) == [("A", 4.0, 3, 4.0, 3), ("B", 1.0, 1, 1.0, 1)]


def test_refresh_of_a_lake_with_compacted_bronze(spark, tmp_path):
    lake, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    for k in range(3):
        source = land(spark, landing, [("A", k, 1.0), ("A", k, 2.0)])
    ingest_compacted(spark, source | {"maxFilesPerTrigger": "1"}, lake, 60, {"availableNow": True})
    land(spark, landing, [("B", 1, 1.0)])
    assert sorted(spark_rows(refresh(spark, source, lake).changes)) == [("A", None, None, 1.0, 6), ("B", None, None, 1.0, 1)]


def test_lake_tasks_from_the_command_line(spark, tmp_path, capfd):
    lake, landing = str(tmp_path / "lake"), str(tmp_path / "landing")
    land(spark, landing, [("A", 2, 1.0), ("B", 4, 2.0)])
    assert cli.main(["refresh", "--lake", lake, "--landing", landing]) == 0
    land(spark, landing, [("A", 4, 3.0)])
    assert cli.main(["refresh", "--lake", lake, "--landing", landing]) == 0
    assert sorted(spark_rows(spark.read.parquet(f"{lake}/gold"))) == [("A", 3.0, 2), ("B", 4.0, 1)]
    assert cli.main(["retrain", "--lake", lake, "--model", str(tmp_path / "model"), "--run-ts", "2026-03-31T02:00:00"]) == 0
    assert spark.read.parquet(f"{lake}/model_runs").first().rows_seen == 2


def test_live_delays_across_a_restart(spark, tmp_path):
    landing, days, checkpoint = (str(tmp_path / n) for n in ("landing", "days", "checkpoint"))
    source = land(spark, landing, [("A", 2, 1.0), ("A", 4, DAY + 1.0)])

    def drain():
        raw = stream_jobs.read_event_stream(spark, source)
        live_station_delays(raw, days, checkpoint, {"availableNow": True}).awaitTermination()
        return {(r.station, str(r.event_day)): (r.avg_delay, r.num_events) for r in read_live_delays(spark, days).collect()}

    assert drain() == {("A", "1970-01-01"): (2.0, 1), ("A", "1970-01-02"): (4.0, 1)}
    # One resent message and one that is late by a day.
    land(spark, landing, [("A", 4, DAY + 1.0), ("A", 8, 2.0)])
    assert drain() == {("A", "1970-01-01"): (5.0, 2), ("A", "1970-01-02"): (4.0, 1)}


def test_live_delays_open_few_folders(spark, tmp_path):
    landing, days, checkpoint = (str(tmp_path / n) for n in ("landing", "days", "checkpoint"))
    for k in range(7):
        source = land(spark, landing, [("A", k, DAY * (k % 2) + k), (f"S{k}", k, 1.0)])
    raw = stream_jobs.read_event_stream(spark, source | {"maxFilesPerTrigger": "1"})
    live_station_delays(raw, days, checkpoint, {"availableNow": True}, whole_every=3).awaitTermination()
    found = read_live_delays(spark, days)
    assert {f.split("batch=")[1].split("/")[0] for f in found.inputFiles()} == {"5", "6"}
    assert sorted(spark_rows(found.selectExpr("station", "unix_date(event_day)", "avg_delay", "num_events"))) == [
        ("A", 0, 3.0, 4), ("A", 1, 3.0, 3), *[(f"S{k}", 0, float(k), 1) for k in range(7)]]


@pytest.mark.parametrize("job, sql", [
    (station_jobs.station_spellings, station_jobs.STATION_SPELLINGS_SQL),
    (station_jobs.ingest_health_by_day, station_jobs.INGEST_HEALTH_BY_DAY_SQL),
    (stream_jobs.live_station_delays, stream_jobs.LIVE_STATION_DELAYS_SQL),
])
def test_job_matches_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_spellings_of_one_name(spark):
    names = [("Orléans", 5), ("orléans", 1), (" ORLÉANS ", 5), ("Orleans", 9), ("", 1), (" ", 2)]
    gold = spark.createDataFrame([(n, 1.0, k) for n, k in names], "station string, avg_delay double, num_events bigint")
    assert {r.station: r.main_station for r in main_spellings(gold).collect()} == {
        "Orléans": " ORLÉANS ", "orléans": " ORLÉANS ", " ORLÉANS ": " ORLÉANS ",
        "Orleans": "Orleans", "": " ", " ": " "}
