"""Service alerts as disruptions with a beginning, an end, and the train runs that they touched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.functions.timefmt import utc_date
from delaylake.operators.feeds import ALERT_FEED, TRIP_FEED

SERIES = ["entity_id", "started_at"]


def numbered_polls(feeds: DataFrame) -> DataFrame:
    """The polls with a decodable alert snapshot (``fetched_at``), numbered in order (``poll``).

    Polls are counted within their day first, so only one row for each day is put in order in one place.
    """
    polls = feeds.where(F.col("decoded") & (F.col("feed_kind") == ALERT_FEED)).select("fetched_at").distinct().withColumn(
        "day", utc_date(F.col("fetched_at")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = polls.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("day").orderBy("fetched_at"))
    return polls.withColumn("within", within).join(days, "day").select("fetched_at", (F.col("before") + F.col("within")).alias("poll"))


def _days(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(utc_date(first), utc_date(last)))


def _touched_runs(series: DataFrame, feeds: DataFrame) -> DataFrame:
    """Distinct train runs with an update on a route that the series names, while it lasts.

    Both sides meet per route and day: a run's updates of a day are one row that holds their times, and a series has one
    row for each of its days.
    """
    update = F.col("entity.trip_update")
    updates = feeds.where(F.col("decoded") & (F.col("feed_kind") == TRIP_FEED)).select("fetched_at", F.explode("entity").alias("entity")).where(
        (update["trip_id"] != "") & (update["route_id"] != "")).select(
        "fetched_at", utc_date(F.col("fetched_at")).alias("day"), update["route_id"].alias("route_id"),
        F.struct(update["trip_id"].alias("trip_id"), F.nullif(update["start_date"], F.lit("")).alias("start_date")).alias("run"))
    seen = updates.groupBy("route_id", "day", "run").agg(F.collect_set("fetched_at").alias("times"))
    lasting = series.select(*SERIES, "last_seen_at", F.explode("route_ids").alias("route_id")).select(
        "*", _days(F.col("started_at"), F.col("last_seen_at")).alias("day"))
    during = F.exists("times", lambda t: t.between(F.col("started_at"), F.col("last_seen_at")))
    return lasting.join(seen, ["route_id", "day"]).where(during).select(*SERIES, "run").distinct().groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("affected_runs"))


def alert_lifetimes(feeds: DataFrame) -> DataFrame:
    """One row per alert and unbroken series of polls that carry it, from decoded ``feeds``.

    Returns ``entity_id``, ``started_at``, ``last_seen_at``, ``ended_at`` (the next poll, NULL while the alert is out),
    ``polls`` and ``affected_runs``. An alert that returns after a poll without it starts a new row. Polls without a
    decodable alert snapshot tell nothing, so they neither end nor extend a series.
    """
    polls = numbered_polls(feeds)
    no_routes = F.array().cast("array<string>")
    carried = feeds.where(F.col("decoded") & (F.col("feed_kind") == ALERT_FEED)).select(
        "fetched_at", F.explode("entity").alias("entity")).where("entity.alert IS NOT NULL").groupBy(
        F.col("entity.id").alias("entity_id"), "fetched_at").agg(
        F.array_distinct(F.flatten(F.collect_set(F.coalesce("entity.alert.route_ids", no_routes)))).alias("route_ids"))
    # Within a series, the number of the poll and that of the alert's appearance grow together.
    turn = F.row_number().over(Window.partitionBy("entity_id").orderBy("poll"))
    series = carried.join(polls, "fetched_at").withColumn("series", F.col("poll") - turn).groupBy("entity_id", "series").agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_seen_at"), F.count(F.lit(1)).alias("polls"),
        F.max("poll").alias("last_poll"), F.array_distinct(F.flatten(F.collect_set("route_ids"))).alias("route_ids"))
    following = polls.select((F.col("poll") - 1).alias("last_poll"), F.col("fetched_at").alias("ended_at"))
    return series.join(following, "last_poll", "left").join(_touched_runs(series, feeds), SERIES, "left").select(
        "entity_id", "started_at", "last_seen_at", "ended_at", "polls", F.coalesce("affected_runs", F.lit(0)).alias("affected_runs"))
