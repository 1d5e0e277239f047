import datetime as dt

import pytest
from delaylake.plans import model_jobs as mj
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_fit_mae_predict_match_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(mj.fit_station_delay_model(spark, data_dir), mj.FIT_STATION_DELAY_MODEL_SQL, data_dir)
    assert_matches_sql(mj.station_model_mae(spark, data_dir), mj.STATION_MODEL_MAE_SQL, data_dir)
    assert_matches_sql(mj.predict_station_delay(spark, data_dir), mj.PREDICT_STATION_DELAY_SQL, data_dir)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_latest_model_run_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(mj.latest_model_run(spark, data_dir), mj.LATEST_MODEL_RUN_SQL, data_dir)


def test_append_model_run_keeps_log(spark, small):
    run_ts = dt.datetime(2026, 3, 31, 2, 0, tzinfo=dt.timezone.utc)
    log = mj.append_model_run(spark, small, run_ts=run_ts)
    _, before = duck("SELECT count(*) FROM model_runs", small)
    assert log.count() == before[0][0] + 1
    assert log.where("run_ts = timestamp'2026-03-31 02:00:00'").count() == 1


def test_metrics_record_job(spark, small):
    out = mj.station_model_metrics(spark, small, run_ts=dt.datetime(2026, 3, 31, tzinfo=dt.timezone.utc))
    row = out.first()
    assert out.count() == 1 and row["timestamp"] == "2026-03-31T00:00:00"


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_metrics_record_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(mj.station_model_metrics(spark, data_dir), mj.STATION_MODEL_METRICS_SQL, data_dir)
