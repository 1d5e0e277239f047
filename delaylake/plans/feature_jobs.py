"""Route-hour feature jobs: zero-fill, formula model fit and scoring, CSV export.

The formula model is fitted on the warehouse's route-hour history
(``warehouse_features``) and applied either to that history or to fresh
features built from the landed feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import delay_forecast, formula_model, rolling_model
from delaylake.operators.models import fill_missing
from delaylake.plans.feed_jobs import build_route_hour_features
from delaylake.plans.workspace import run_folder
from delaylake.sinks.files import write_csv, write_scored_csv
from delaylake.sources.feature_csv import read_features_csv
from delaylake.sources.tables import WAREHOUSE_FEATURE_SCHEMA, read_table

SCORED_SCHEMA = WAREHOUSE_FEATURE_SCHEMA + ", predicted_avg_delay double"
FRESH_SCORED_SCHEMA = (
    "event_date string, event_hour string, route_id string, avg_delay_seconds double, "
    "max_delay_seconds double, tu_events bigint, alerts_count bigint, predicted_avg_delay double"
)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_features")


def fill_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse feature rows with every missing value replaced by zero ("0" for text)."""
    return fill_missing(_history(spark, data_dir))


def fit_and_save(history: DataFrame, artifact_path: str) -> DataFrame:
    """Fit the formula model on ``history``, save it and return the saved one."""
    formula_model.save_formula_model(formula_model.fit_formula_model(history), artifact_path)
    return formula_model.load_formula_model(history.sparkSession, artifact_path)


def fit_route_hour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the route-hour formula model, one row per term; the model is saved as an artifact."""
    root = run_folder(spark, "fit-route-hour")
    model = fit_and_save(_history(spark, data_dir), f"{root}/models/route_hour_formula_model")
    return formula_model.formula_terms(model)


def score_route_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows scored by the saved formula model, written as CSV and read back."""
    root = run_folder(spark, "score-route-hour")
    artifact = f"{root}/models/route_hour_formula_model"
    fit_and_save(_history(spark, data_dir), artifact)
    scored = formula_model.score_features(formula_model.load_formula_model(spark, artifact), _history(spark, data_dir))
    write_scored_csv(scored, f"{root}/scored")
    return read_features_csv(spark, f"{root}/scored", SCORED_SCHEMA, complete=True)


def route_hour_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on warehouse history, then score fresh route-hour features from the landed feeds."""
    root = run_folder(spark, "route-hour-e2e")
    artifact = f"{root}/models/route_hour_formula_model"
    fit_and_save(_history(spark, data_dir), artifact)
    fresh = build_route_hour_features(spark, data_dir, "route-hour-e2e-features", keep_zero_delay=False)
    scored = formula_model.score_features(formula_model.load_formula_model(spark, artifact), fresh)
    write_scored_csv(scored, f"{root}/scored")
    return read_features_csv(spark, f"{root}/scored", FRESH_SCORED_SCHEMA, complete=True)


def score_csv(spark: SparkSession, csv_path: str, artifact_path: str, out_path: str, complete: bool = False) -> DataFrame:
    """Score a feature CSV with a saved model, without refitting; writes the scored rows as CSV and returns them read back.

    Fails if there is no model at ``artifact_path``. ``complete`` is that of ``read_features_csv``.
    """
    model = formula_model.load_formula_model(spark, artifact_path)
    scored = formula_model.score_features(model, read_features_csv(spark, csv_path, complete=complete))
    write_scored_csv(scored, out_path)
    return read_features_csv(spark, out_path, SCORED_SCHEMA, complete=True)


def backtest_route_hour_model(spark: SparkSession, data_dir: str, first_date: str = "2026-02-01") -> DataFrame:
    """The route-hour model's error per route on dates it has not seen.

    Rows before ``first_date`` train the model; the others reach it as a CSV, scored with the saved artifact.
    """
    root = run_folder(spark, "backtest-route-hour")
    rows = fill_missing(_history(spark, data_dir))
    fit_and_save(rows.where(F.col("event_date") < first_date), f"{root}/models/route_hour_formula_model")
    write_csv(rows.where(F.col("event_date") >= first_date), f"{root}/later")
    scored = score_csv(spark, f"{root}/later", f"{root}/models/route_hour_formula_model", f"{root}/scored", complete=True)
    over = F.col("predicted_avg_delay") - F.col("avg_delay_seconds")
    return scored.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("scored_rows"), F.avg(F.abs(over)).alias("mae"), F.avg(over).alias("bias"))


def forecast_route_delays(spark: SparkSession, data_dir: str, first_date: str = "2026-02-01") -> DataFrame:
    """Each route's mean delay forecast per hour from ``first_date`` on, from earlier warehouse history.

    The saved model makes the forecasts. Its error is shown beside that of each route's plain mean.
    """
    path = f"{run_folder(spark, 'forecast-route-delays')}/models/route_delay_forecast"
    rows = _history(spark, data_dir)
    history, later = rows.where(F.col("event_date") < first_date), rows.where(F.col("event_date") >= first_date)
    delay_forecast.save_forecast(delay_forecast.fit_forecast(history), path)
    forecasts = delay_forecast.forecast_delays(delay_forecast.load_forecast(spark, path), later)
    delay_forecast.forecast_errors(forecasts, history, later).show()
    return forecasts


def rolling_route_hour_model(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """How the route-hour model changes over time: its terms and error for each day, trained on the last ``days`` days.

    Rows are summed up once for each day and kept; all windows are fitted from these sums.
    """
    path = f"{run_folder(spark, 'rolling-route-hour')}/daily_sums"
    rolling_model.save_daily_sums(_history(spark, data_dir), path)
    return rolling_model.fit_windows(rolling_model.load_daily_sums(spark, path), days)


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

FILL_MISSING_FEATURES_SQL = """
SELECT coalesce(event_date, '0') AS event_date,
       coalesce(event_hour, '0') AS event_hour,
       coalesce(route_id, '0') AS route_id,
       CASE WHEN avg_delay_seconds IS NULL OR isnan(avg_delay_seconds) THEN 0.0 ELSE avg_delay_seconds END
         AS avg_delay_seconds,
       CASE WHEN max_delay_seconds IS NULL OR isnan(max_delay_seconds) THEN 0.0 ELSE max_delay_seconds END
         AS max_delay_seconds,
       coalesce(tu_events, 0) AS tu_events,
       coalesce(alerts_count, 0) AS alerts_count
FROM warehouse_features
"""
