"""Jobs over the past of the station flow: gold at any hour, replayed predictions, and delay percentiles by period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import delay_summaries, gold_history
from delaylake.operators.events import bronze_events
from delaylake.operators.metrics import deduplicate
from delaylake.plans.retrain import STATION_MODEL_NAME, STATION_SOURCE_TABLE
from delaylake.plans.station_jobs import PARSED_MESSAGES_SQL, SILVER_STATION_EVENTS_SQL
from delaylake.plans.workspace import run_folder
from delaylake.sinks.layers import append_layer, overwrite_layer, path_exists
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table


def extend_history(spark: SparkSession, messages: DataFrame, folder: str, every: int = gold_history.HOUR) -> DataFrame:
    """Take newly arrived ``messages`` into the history stored in ``folder``, and return gold's whole history.

    What is stored are the events with the refresh that took each in; resent ones are recognised there. Messages must come
    in the order of their arrival from one call to the next.
    """
    found, path = gold_history.first_refreshes(messages, every), f"{folder}/events"
    if path_exists(spark, path):
        found = found.join(read_layer(spark, path), gold_history.EVENT, "left_anti")
    append_layer(found, path)
    return gold_history.gold_history(read_layer(spark, path))


def station_gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's gold after each hourly refresh that brought it new events, and how long it held."""
    return extend_history(spark, read_table(spark, data_dir, "station_messages"), run_folder(spark, "gold-history"))


def train_daily(history: DataFrame, until: dt.datetime, folder: str) -> DataFrame:
    """Train the station model for every midnight up to ``until``; models and run log are written under ``folder``.

    Each model is a row of its own, in a folder that its training date names. Returns all models.
    """
    path = f"{folder}/models"
    lines = gold_history.daily_lines(history, until).withColumn("trained_on", F.date_format("trained_at", "yyyy-MM-dd"))
    overwrite_layer(lines.repartition("trained_on"), path, partition_by=["trained_on"])
    models = read_layer(history.sparkSession, path)
    append_layer(models.select(
        F.col("trained_at").alias("run_ts"), F.lit(STATION_MODEL_NAME).alias("model_name"), F.lit(STATION_SOURCE_TABLE).alias("source_table"),
        "rows_seen", "mae", F.concat(F.lit(f"{path}/trained_on="), F.col("trained_on").cast("string")).alias("artifact_path")), f"{folder}/model_runs")
    return models


def replay_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past requests answered with the model that daily retraining had at that time, without later messages."""
    root = run_folder(spark, "replay-predictions")
    messages, requests = (read_table(spark, data_dir, t) for t in ("station_messages", "prediction_requests"))
    asked = requests.select("request_id", "num_events", (gold_history.next_refresh(F.col("received_at"), gold_history.DAY) - F.expr(
        "INTERVAL 1 DAY")).alias("trained_at"))
    until = asked.agg(F.max("trained_at")).first()[0] or dt.datetime(1970, 1, 1)
    overwrite_layer(gold_history.gold_history(gold_history.first_refreshes(messages, gold_history.DAY)), f"{root}/history")
    models = train_daily(read_layer(spark, f"{root}/history"), until, root).select(
        "trained_at", F.col("trained_at").alias("found"), "slope", "intercept")
    return asked.join(models, "trained_at", "left").select(
        "request_id", "num_events", F.col("found").alias("trained_at"),
        (F.col("intercept") + F.col("slope") * F.col("num_events")).alias("predicted_delay"))


def station_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's typical (median) and bad (90th percentile) delay per day, week and month.

    One summary for each station and day is stored; weeks and months are merged from these.
    """
    path = f"{run_folder(spark, 'delay-summaries')}/daily"
    overwrite_layer(delay_summaries.daily_summaries(deduplicate(bronze_events(read_table(spark, data_dir, "station_messages")))), path)
    return delay_summaries.delay_percentiles(read_layer(spark, path))


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

_FIRST_ARRIVALS = f"""
SELECT station, delay_minutes, timestamp, min(kafka_ts) AS arrived FROM ({PARSED_MESSAGES_SQL})
WHERE station IS NOT NULL AND delay_minutes IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(timestamp)
GROUP BY ALL
"""

STATION_GOLD_HISTORY_SQL = f"""
WITH added AS (
  SELECT station, date_trunc('hour', arrived) + INTERVAL 1 HOUR AS valid_from, count(*) AS n, sum(delay_minutes) AS total
  FROM ({_FIRST_ARRIVALS}) GROUP BY ALL
)
SELECT station, valid_from, lead(valid_from) OVER w AS valid_to, (sum(total) OVER w / sum(n) OVER w)::DOUBLE AS avg_delay,
       (sum(n) OVER w)::BIGINT AS num_events
FROM added WINDOW w AS (PARTITION BY station ORDER BY valid_from)
"""

REPLAY_DAILY_PREDICTIONS_SQL = f"""
WITH first AS ({_FIRST_ARRIVALS}), asked AS (
  SELECT request_id, num_events, date_trunc('day', received_at) AS midnight FROM prediction_requests
), gold AS (
  SELECT midnight, station, avg(delay_minutes) AS avg_delay, count(*) AS n
  FROM (SELECT DISTINCT midnight FROM asked) JOIN first ON arrived < midnight GROUP BY ALL
), lines AS (
  SELECT midnight, coalesce(regr_slope(avg_delay, n), 0) AS slope, coalesce(regr_intercept(avg_delay, n), avg(avg_delay)) AS intercept
  FROM gold GROUP BY midnight
)
SELECT request_id, num_events, lines.midnight AS trained_at, intercept + slope * num_events AS predicted_delay
FROM asked LEFT JOIN lines USING (midnight)
"""

#: Every delay of a group; a percentile may be any of these within its allowed rank error.
DELAYS_BY_PERIOD_SQL = f"""
SELECT station, period, date_trunc(period, event_time AT TIME ZONE 'UTC')::DATE AS starts_on, list(delay_minutes) AS delays
FROM ({SILVER_STATION_EVENTS_SQL}), (VALUES ('day'), ('week'), ('month')) p(period)
WHERE event_time IS NOT NULL GROUP BY ALL
"""
