import os
import subprocess
import sys

from delaylake import cli

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_is_listed():
    names = set(cli.jobs())
    assert {"station_gold", "refresh_lake", "normalize_feeds", "route_hour_features", "retrain_station_model",
            "ingest_station_stream", "load_route_hour_warehouse", "fit_route_hour_model"} <= names
    assert "gold_layer" not in names and "read_events" not in names


def test_run_a_job_from_the_command_line(small, tmp_path):
    out = tmp_path / "gold"
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "delaylake", "run", "latest_model_run", "--data", small, "--out", str(out)],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_run_time_argument():
    import datetime as dt

    assert cli.parse_run_ts("2026-03-31T02:00:00") == dt.datetime(2026, 3, 31, 2, tzinfo=dt.timezone.utc)
    assert cli.parse_run_ts("2026-03-31T04:00:00+02:00") == dt.datetime(2026, 3, 31, 2, tzinfo=dt.timezone.utc)


def test_metrics_job_with_run_time(small, tmp_path):
    out = tmp_path / "metrics"
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "delaylake", "run", "station_model_metrics", "--data", small, "--out", str(out),
         "--run-ts", "2026-03-31T02:00:00"],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    import pyarrow.parquet as pq

    table = pq.read_table(str(out))
    assert table.column("timestamp").to_pylist() == ["2026-03-31T02:00:00"]
