"""Gold as it stood at every refresh, from the time at which each event first arrived.

A refresh takes in all messages that arrived before it. An event counts from the first refresh that finds a copy of it, so
resent messages change nothing. Gold of all refreshes comes from one aggregate and a running sum per station, not from
one rebuild for each refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.operators.events import drop_incomplete, parse_events

EVENT = ["station", "delay_minutes", "timestamp"]
HOUR, DAY = 3600, 86_400


def next_refresh(arrived: Column, every: int) -> Column:
    """The first refresh after ``arrived``, if they run at every full ``every`` seconds since the epoch (UTC)."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(arrived) / every) + 1) * every)


def first_refreshes(messages: DataFrame, every: int = HOUR) -> DataFrame:
    """The distinct events in ``messages`` (``kafka_ts``, ``value``) with the refresh that takes each in (``taken_in``)."""
    events = drop_incomplete(parse_events(messages.select("kafka_ts", "value")))
    return events.groupBy(*EVENT).agg(next_refresh(F.min("kafka_ts"), every).alias("taken_in"))


def gold_history(events: DataFrame) -> DataFrame:
    """A row for every refresh that brings a station new events, with its gold from ``valid_from`` until ``valid_to``."""
    added = events.groupBy("station", F.col("taken_in").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay_minutes").alias("total"))
    order = Window.partitionBy("station").orderBy("valid_from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "station", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        (F.sum("total").over(so_far).cast("double") / F.sum("n").over(so_far)).alias("avg_delay"),
        F.sum("n").over(so_far).alias("num_events"))


def gold_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """Gold as a refresh at ``at`` left it, from the stored history."""
    now = F.lit(at).cast("timestamp")
    return history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now))).select(
        "station", "avg_delay", "num_events")


def daily_lines(history: DataFrame, until: dt.datetime) -> DataFrame:
    """The station model that each midnight's training gives, up to ``until``, from a history with daily refreshes.

    One row per ``trained_at``: ``slope``, ``intercept``, ``rows_seen`` and ``mae`` on the training rows. A day without new
    events is trained on unchanged gold. Each station counts once for every midnight.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    last = F.least(F.coalesce(F.col("valid_to") - one_day, F.lit(until)), F.lit(until))
    gold = history.where(F.col("valid_from") <= F.lit(until)).select(
        "avg_delay", "num_events", F.explode(F.sequence("valid_from", last, one_day)).alias("trained_at"))
    lines = gold.groupBy("trained_at").agg(
        F.coalesce(F.regr_slope("avg_delay", "num_events"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("avg_delay", "num_events"), F.avg("avg_delay")).alias("intercept"),
        F.count(F.lit(1)).alias("rows_seen"))
    error = F.abs(F.col("avg_delay") - F.col("intercept") - F.col("slope") * F.col("num_events"))
    return gold.join(lines, "trained_at").groupBy("trained_at", "slope", "intercept", "rows_seen").agg(F.avg(error).alias("mae"))
