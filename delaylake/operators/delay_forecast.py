"""Forecasts of a route's mean delay ahead of time: the route's usual delay, plus what the hour of day adds on any route.

The model is a small table: one row for each route, one for each hour of day, and one for all routes together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MODEL = "kind string, route_id string, event_hour int, num_rows long, seconds double"

#: An hour's or a route's own rows count against this many rows of the average hour or route.
HOUR_PRIOR_ROWS = 5.0
ROUTE_PRIOR_ROWS = 1.0

KEY = ["event_date", "event_hour", "route_id"]


def hour_number() -> Column:
    """The hour as an integer ("08" is 8); NULL where the text is no whole number."""
    return F.when(F.col("event_hour").rlike(r"\A[0-9]+\z"), F.col("event_hour").try_cast("int"))


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where("avg_delay_seconds IS NOT NULL AND NOT isnan(avg_delay_seconds)")


def fit_forecast(history: DataFrame) -> DataFrame:
    """Learn from route-hour rows; rows that were loaded twice count once, rows without a delay not at all.

    An hour is compared within each route, so that hours in which mostly late routes run don't look late themselves.
    """
    cells = labelled(history.distinct()).groupBy("route_id", hour_number().alias("event_hour")).agg(
        F.count(F.lit(1)).alias("num_rows"), F.sum("avg_delay_seconds").alias("total"))
    route = Window.partitionBy("route_id")  # at most one row for each hour
    usual = F.sum("total").over(route) / F.sum("num_rows").over(route)
    hours = cells.withColumn("added", F.col("total") - F.col("num_rows") * usual).where("event_hour IS NOT NULL").groupBy("event_hour").agg(
        F.sum("num_rows").alias("hour_rows"), (F.sum("added") / (F.sum("num_rows") + HOUR_PRIOR_ROWS)).alias("seconds"))
    rest = F.col("total") - F.col("num_rows") * F.coalesce("seconds", F.lit(0.0))
    routes = cells.join(hours, "event_hour", "left").withColumn("rest", rest).rollup("route_id").agg(
        F.when(F.grouping("route_id") == 1, "all").otherwise("route").alias("kind"),
        F.sum("num_rows").alias("num_rows"), (F.sum("rest") / F.sum("num_rows")).alias("seconds"))
    return routes.select("kind", "route_id", F.lit(None).cast("int").alias("event_hour"), "num_rows", "seconds").union(
        hours.select(F.lit("hour"), F.lit(None).cast("string"), "event_hour", "hour_rows", "seconds"))


def save_forecast(model: DataFrame, path: str) -> None:
    """Write the model as Parquet, replacing any earlier one."""
    model.write.mode("overwrite").parquet(path)


def load_forecast(spark: SparkSession, path: str) -> DataFrame:
    """A saved model; raises if there is none."""
    return spark.read.schema(MODEL).parquet(path)


def forecast_delays(model: DataFrame, rows: DataFrame) -> DataFrame:
    """One forecast for each distinct date, hour and route in ``rows``, from these three values and the model alone.

    Rows without a date, a route or a whole number as hour are left out. A route or hour that the model doesn't know
    counts as an average one; a model without any history forecasts zero.
    """
    average = model.where("kind = 'all'").first()
    mean = F.lit(average["seconds"] if average else 0.0)
    weight = F.col("num_rows") / (F.col("num_rows") + ROUTE_PRIOR_ROWS)
    routes = model.where("kind = 'route'").select("route_id", ((F.col("seconds") - mean) * weight).alias("of_route"))
    hours = model.where("kind = 'hour'").select("event_hour", F.col("seconds").alias("of_hour"))
    asked = rows.select("event_date", hour_number().alias("event_hour"), "route_id").dropna().distinct()
    value = mean + F.coalesce("of_route", F.lit(0.0)) + F.coalesce("of_hour", F.lit(0.0))
    return asked.join(routes, "route_id", "left").join(hours, "event_hour", "left").select(*KEY, value.alias("forecast_delay_seconds"))


def forecast_errors(forecasts: DataFrame, history: DataFrame, later: DataFrame) -> DataFrame:
    """Mean absolute error of the forecasts over ``later``, beside that of forecasting each route's mean over the history."""
    known = labelled(history.distinct())
    mean = F.lit(known.agg(F.avg("avg_delay_seconds")).first()[0] or 0.0)
    means = known.groupBy("route_id").agg(F.avg("avg_delay_seconds").alias("route_mean"))
    actual = labelled(later).withColumn("event_hour", hour_number()).join(forecasts, KEY).join(means, "route_id", "left")
    return actual.agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.avg(F.abs(F.col("avg_delay_seconds") - F.col("forecast_delay_seconds"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("avg_delay_seconds") - F.coalesce("route_mean", mean))).alias("route_mean_mae"))
