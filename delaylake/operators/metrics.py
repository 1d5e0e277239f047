"""Layer-building aggregates: deduplication, per-station metrics and row counts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from delaylake.functions.timefmt import utc_date


def deduplicate(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Collapse rows equal in every column (or in ``keys``) to one.

    Spark plans this as a two-phase hash aggregate: copies collapse inside
    each map task before the shuffle, so a hot key ships one row per task.
    """
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()


def dedup_whole_seconds(bronze: DataFrame) -> DataFrame:
    """Merge bronze copies that differ only in the sub-second part of the timestamp.

    Key: exact station text, delay_minutes and event_time (a NULL event_time is
    one key value). The kept timestamp is the smallest of the group, which
    truncates to the group's event_time.
    """
    return (
        bronze.groupBy("station", "delay_minutes", "event_time")
        .agg(F.min("timestamp").alias("timestamp"))
        .select("station", "delay_minutes", "timestamp", "event_time")
    )


def station_metrics(silver: DataFrame) -> DataFrame:
    """Gold: all-time mean delay and event count per exact station text.

    Partial aggregation runs before the shuffle, so a station holding a large
    share of events still sends one partial row per map task.
    """
    return silver.groupBy("station").agg(
        F.avg("delay_minutes").cast("double").alias("avg_delay"),
        F.count(F.lit(1)).alias("num_events"),
    )


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """How many rows carry each value of ``key`` (NULL is one value)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def station_days(events: DataFrame) -> DataFrame:
    """Mean delay and event count per station and UTC date of the event time; events without one are left out."""
    dated = events.where(F.col("event_time").isNotNull())
    return dated.groupBy("station", utc_date(F.col("event_time")).alias("event_day")).agg(
        F.avg("delay_minutes").cast("double").alias("avg_delay"),
        F.count(F.lit(1)).alias("num_events"),
    )


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def main_spellings(gold: DataFrame) -> DataFrame:
    """Each station beside the main spelling of its name: the one with most events, on a tie the first in code-point order.

    Spellings of one name differ only in Unicode composition, case and white space; accents, punctuation and digits tell
    names apart. Unicode composition is the one step Spark has no function for; it runs on gold's one row per station.
    """
    name = F.trim(F.regexp_replace(F.lower(_composed("station")), r"\p{IsWhite_Space}+", " "))
    by_use = Window.partitionBy("name").orderBy(F.desc("num_events"), "station")
    return gold.withColumn("name", name).select(
        "station", F.first("station").over(by_use).alias("main_station"), "num_events")


def ingest_health(messages: DataFrame) -> DataFrame:
    """Per UTC arrival date: messages, rejected and resent ones, new events and those of an earlier day.

    ``messages`` are parsed messages with ``kafka_ts`` and the ``reason`` they are rejected for, if any. An event is new on
    the day its first copy arrives; every further copy is a resend of the day it comes. Copies are counted per event and
    day before any event's days are compared, so a message resent without end costs one row a day.
    """
    event = ["station", "delay_minutes", "timestamp"]
    accepted = F.col("reason").isNull()
    daily = messages.select(
        utc_date(F.col("kafka_ts")).alias("arrival_date"), accepted.alias("accepted"), "event_time",
        *[F.when(accepted, F.col(c)).alias(c) for c in event],
    ).groupBy("arrival_date", "accepted", *event).agg(
        F.count(F.lit(1)).alias("n"), F.min(utc_date(F.col("event_time"))).alias("event_day"))
    first = F.min("arrival_date").over(Window.partitionBy("accepted", *event))
    new = F.col("accepted") & (F.col("arrival_date") == F.col("first_date"))
    return daily.withColumn("first_date", first).groupBy("arrival_date").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(F.col("n"))).alias("rejected"),
        F.sum(F.when(F.col("accepted"), F.col("n") - new.cast("int")).otherwise(0)).alias("resent"),
        F.count_if(new).alias("new_events"),
        F.count_if(new & (F.col("event_day") < F.col("arrival_date"))).alias("late_events"),
    )
