"""Jobs over the past of the station flow, against SQL over the raw messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaylake.operators.gold_history import gold_as_of
from delaylake.plans import history_jobs as hj
from delaylake.plans import station_jobs as sj
from delaylake.plans.workspace import run_folder
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_multiset, duck, spark_rows


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("job,sql", [
    (hj.station_gold_history, hj.STATION_GOLD_HISTORY_SQL), (hj.replay_daily_predictions, hj.REPLAY_DAILY_PREDICTIONS_SQL)])
def test_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_history_continues_and_gives_gold_of_any_time(spark, small):
    messages, folder = read_table(spark, small, "station_messages"), run_folder(spark, "test-history")
    cut = dt.datetime(2026, 3, 16, 7, tzinfo=dt.timezone.utc)
    early = F.col("kafka_ts") < F.lit(cut)
    hj.extend_history(spark, messages.where(early), folder)
    history = hj.extend_history(spark, messages.where(~early), folder)
    hj.extend_history(spark, messages.limit(0), folder)
    assert_matches_sql(history, hj.STATION_GOLD_HISTORY_SQL, small)
    _, now = duck(sj.STATION_GOLD_SQL, small)
    assert_same_multiset(spark_rows(history.where("valid_to IS NULL").select("station", "avg_delay", "num_events")), now)
    _, then = duck(sj.STATION_GOLD_SQL.replace("FROM station_messages", "FROM station_messages WHERE kafka_ts < '2026-03-16 07:00:00+00'"), small)
    assert then != now
    assert_same_multiset(spark_rows(gold_as_of(history, cut)), then)


def test_every_training_is_logged(spark, small):
    history = hj.gold_history.gold_history(hj.gold_history.first_refreshes(read_table(spark, small, "station_messages"), 86_400))
    folder = run_folder(spark, "test-trainings")
    models = hj.train_daily(history, dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc), folder)
    runs = read_layer(spark, f"{folder}/model_runs")
    assert runs.count() == models.count() > 10
    newest = runs.orderBy(F.desc("run_ts")).first()
    kept = read_layer(spark, newest["artifact_path"]).first()
    assert (kept["rows_seen"], kept["mae"]) == (newest["rows_seen"], newest["mae"])


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_percentiles_are_within_a_point_of_rank(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    groups = {tuple(r[:3]): r[3] for r in duck(hj.DELAYS_BY_PERIOD_SQL, data_dir)[1]}
    found = hj.station_delay_percentiles(spark, data_dir).collect()
    assert {tuple(r)[:3] for r in found} == set(groups)
    for row in found:
        delays = groups[tuple(row)[:3]]
        assert row["num_events"] == len(delays)
        for p, value in ((50, row["p50_delay"]), (90, row["p90_delay"])):
            assert value in delays
            assert 100 * sum(d < value for d in delays) <= (p + 1) * len(delays)
            assert 100 * sum(d <= value for d in delays) >= (p - 1) * len(delays)
