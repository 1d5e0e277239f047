"""Delays along a train's way: each stop's latest known delay, and what is gained between neighbouring stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ["trip_id", "start_date"]


def latest_stop_delays(entities: DataFrame) -> DataFrame:
    """One row for each stop of each train run: ``trip_id``, ``start_date``, ``stop_sequence``, ``stop_id``, ``delay``.

    ``entities`` come from feeds decoded with all stops. A stop is one ``stop_sequence``; updates without one, or of no
    trip, are left out. Delay and stop id are those of the latest poll that has one; within a poll the largest delay and
    the last id in code-point order win, so repeated entities and files change nothing.
    """
    update = F.col("entity.trip_update")
    stops = entities.where((F.col("part") == "trip_update") & (update["trip_id"] != "")).select(
        update["trip_id"].alias("trip_id"), F.nullif(update["start_date"], F.lit("")).alias("start_date"), "fetched_at",
        F.inline(update["stops"]),
    ).where("stop_sequence IS NOT NULL")

    def latest(name: str):
        return F.max(F.when(F.col(name).isNotNull(), F.struct("fetched_at", name)))[name]

    return stops.withColumn("stop_id", F.nullif("stop_id", F.lit(""))).groupBy(*RUN, "stop_sequence").agg(
        latest("stop_id").alias("stop_id"), latest("arrival_delay").alias("delay"))


def delay_gains(stops: DataFrame) -> DataFrame:
    """Passages and mean gain in seconds between successive stops, over all runs of ``latest_stop_delays``.

    Neighbours by ``stop_sequence`` make a passage if both have a delay and an id and the ids differ. A stop whose delay
    is unknown parts its neighbours; no passage leaps over it.
    """
    order = Window.partitionBy(*RUN).orderBy("stop_sequence")
    passages = stops.select(
        F.col("stop_id").alias("from_stop_id"), F.lead("stop_id").over(order).alias("to_stop_id"),
        (F.lead("delay").over(order).cast("long") - F.col("delay")).alias("gain"),
    ).where("from_stop_id <> to_stop_id AND gain IS NOT NULL")
    return passages.groupBy("from_stop_id", "to_stop_id").agg(
        F.count(F.lit(1)).alias("passages"), F.avg("gain").alias("avg_gain_seconds"))
