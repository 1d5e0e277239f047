"""Station-model jobs over the landed tables: fit, score, metrics, retrain, run log, predictions.

The model is trained on the gold layer built from ``station_messages``.
Unless given, the run time is the broker time of the newest message, so a
rerun over the same data reproduces the same records.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import models
from delaylake.plans import retrain as rt
from delaylake.plans.station import LakePaths, gold_from_messages
from delaylake.plans.station_jobs import STATION_GOLD_SQL
from delaylake.plans.workspace import run_folder
from delaylake.sinks.layers import append_layer
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table


@dataclass
class GoldRun:
    """Gold built for one run: the layer, the run folder and the newest message's broker time."""

    gold: DataFrame
    root: str
    newest_message_ts: dt.datetime | None


def gold_layer(spark: SparkSession, data_dir: str, job: str) -> GoldRun:
    """Build gold from the landed messages under a new run folder.

    The newest broker time is observed while gold is built, so the
    default run time costs no extra scan.
    """
    root = run_folder(spark, job)
    paths = LakePaths.under(root)
    obs = Observation("newest_message")
    messages = read_table(spark, data_dir, "station_messages").observe(obs, F.max("kafka_ts").alias("ts"))
    gold_from_messages(messages, paths.gold)
    return GoldRun(read_layer(spark, paths.gold), root, obs.get["ts"])


def fit_station_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of avg_delay on num_events over every gold row, and the rows used."""
    gold = gold_layer(spark, data_dir, "fit-station").gold
    model = models.fit_delay_model(gold)
    slope, intercept = models.line_coefficients(model)
    rows = gold.count()
    return spark.createDataFrame([(slope, intercept, rows)], "slope double, intercept double, rows_seen bigint")


def station_model_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the station model on its own training rows."""
    gold = gold_layer(spark, data_dir, "mae-station").gold
    return models.evaluate_mae(models.fit_delay_model(gold), gold)


def station_model_metrics(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """The latest-metrics record of one training run, written as JSON and read back."""
    built = gold_layer(spark, data_dir, "metrics-station")
    gold, root = built.gold, built.root
    run_ts = run_ts or built.newest_message_ts
    mae = models.evaluate_mae(models.fit_delay_model(gold), gold).first()["mae"]
    path = f"{root}/metrics"
    rt.write_metrics(spark, mae, run_ts, path)
    return spark.read.schema("mae double, timestamp string").json(path)


def retrain_station_model(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime | None = None,
    artifact_path: str | None = None,
) -> DataFrame:
    """One daily retraining run; returns the run row, which is appended to a log that holds all of ``model_runs``."""
    built = gold_layer(spark, data_dir, "retrain-station")
    gold, root = built.gold, built.root
    run_ts = run_ts or built.newest_message_ts
    artifact_path = artifact_path or f"{root}/models/station_delay_model"
    append_layer(read_table(spark, data_dir, "model_runs"), f"{root}/model_runs")
    return rt.retrain(gold, artifact_path, f"{root}/metrics", f"{root}/model_runs", run_ts)


def append_model_run(
    spark: SparkSession,
    data_dir: str,
    run_ts: dt.datetime | None = None,
    artifact_path: str | None = None,
) -> DataFrame:
    """The run log after one more retraining run is appended to it; earlier rows untouched."""
    built = gold_layer(spark, data_dir, "append-run")
    gold, root = built.gold, built.root
    run_ts = run_ts or built.newest_message_ts
    log_path = f"{root}/model_runs"
    append_layer(read_table(spark, data_dir, "model_runs"), log_path)
    rt.retrain(gold, artifact_path or f"{root}/models/station_delay_model", f"{root}/metrics", log_path, run_ts)
    return read_layer(spark, log_path)


def latest_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's latest run from the run log: time, distinct runs, rows seen and error."""
    return rt.latest_runs(read_table(spark, data_dir, "model_runs"))


def predict_station_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted mean delay for every request, from the saved and reloaded station model."""
    built = gold_layer(spark, data_dir, "predict-station")
    gold, root = built.gold, built.root
    path = f"{root}/models/station_delay_model"
    models.save_model(models.fit_delay_model(gold), path)
    model = models.load_model(path)
    requests = read_table(spark, data_dir, "prediction_requests").select("request_id", "num_events")
    return models.predict_delay(model, requests)


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

_LINE_SQL = f"""
SELECT coalesce(regr_slope(avg_delay, num_events), 0) AS slope,
       coalesce(regr_intercept(avg_delay, num_events), avg(avg_delay)) AS intercept,
       count(*) AS rows_seen
FROM ({STATION_GOLD_SQL})
"""

FIT_STATION_DELAY_MODEL_SQL = _LINE_SQL

STATION_MODEL_MAE_SQL = f"""
WITH g AS ({STATION_GOLD_SQL}), m AS ({_LINE_SQL})
SELECT avg(abs(avg_delay - ((SELECT intercept FROM m) + (SELECT slope FROM m) * num_events))) AS mae,
       count(*) AS rows_seen
FROM g
"""

PREDICT_STATION_DELAY_SQL = f"""
WITH m AS ({_LINE_SQL})
SELECT request_id, num_events,
       (SELECT intercept FROM m) + (SELECT slope FROM m) * num_events AS predicted_delay
FROM prediction_requests
"""

LATEST_MODEL_RUN_SQL = """
WITH last AS (
  SELECT model_name, max(run_ts) AS last_run_ts, count(DISTINCT run_ts) AS runs FROM model_runs GROUP BY model_name
)
SELECT l.model_name, l.last_run_ts, l.runs, max(r.rows_seen) AS last_rows_seen, min(r.mae) AS last_mae
FROM last l JOIN model_runs r
  ON r.model_name IS NOT DISTINCT FROM l.model_name AND r.run_ts = l.last_run_ts
GROUP BY l.model_name, l.last_run_ts, l.runs
"""

STATION_MODEL_METRICS_SQL = f"""
WITH e AS ({STATION_MODEL_MAE_SQL}),
     t AS (SELECT timezone('UTC', max(kafka_ts)) AS ts FROM station_messages)
SELECT (SELECT mae FROM e) AS mae,
       CASE WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') END AS timestamp
FROM t
"""
