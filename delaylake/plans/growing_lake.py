"""A lake whose refresh costs what is new, not what the lake holds.

Silver lies in one folder for each day of the events' own time. A copy of an event has the same day, so new events are
compared only with the days they fall on, and are added there as new files; nothing in silver is written again. Gold is
kept as sums, to which each refresh adds those of the new events. Both equal a full rebuild after any order of refreshes.

Every micro-batch of the topic is one step. Its files carry its number, and its sums are written last: readers pass over a
step without complete sums, and repeating one that broke off replaces what it left.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.functions.timefmt import utc_date
from delaylake.operators.events import BRONZE_COLUMNS, bronze_events
from delaylake.operators.quality import validate
from delaylake.plans.standing_lake import StandingRefresh
from delaylake.plans.station import SILVER_RULES
from delaylake.sinks.layers import overwrite_layer
from delaylake.sources.event_stream import read_event_stream
from delaylake.sources.layers import BRONZE_SCHEMA, matching_paths

#: What makes two events copies; the event time follows from the timestamp.
EVENT = ["station", "delay_minutes", "timestamp"]
SILVER_SCHEMA = f"{BRONZE_SCHEMA}, day string, step bigint"
SUMS_SCHEMA = "station string, total_delay bigint, num_events bigint"
#: Events outside these dates share one folder, so that broken clocks make no folder each.
FIRST_DAY, LAST_DAY, OTHER_DAYS = "2000-01-01", "2099-12-31", "other"


def event_day() -> Column:
    day = utc_date(F.col("event_time"))
    return F.when(day.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")), day.cast("string")).otherwise(OTHER_DAYS)


def station_sums(events: DataFrame) -> DataFrame:
    return events.groupBy("station").agg(
        F.sum("delay_minutes").alias("total_delay"), F.count(F.lit(1)).alias("num_events"))


class GrowingLake:
    """The lake in folder ``root``: ``silver_days``, ``gold_sums``, ``gold`` and the ingest's progress."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.silver_path, self.sums_path = f"{self.root}/silver_days", f"{self.root}/gold_sums"

    def last_step(self) -> int:
        """The last complete step; -1 for a new lake."""
        done = matching_paths(self.spark, f"{self.sums_path}/step=*/_SUCCESS")
        return max((int(p.split("/")[-2].removeprefix("step=")) for p in done), default=-1)

    def _silver(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SILVER_SCHEMA)
        return self.spark.read.schema(SILVER_SCHEMA).option("basePath", self.silver_path).parquet(*folders)

    def silver(self) -> DataFrame:
        """Every event once, as of the last complete step."""
        return self._silver(matching_paths(self.spark, f"{self.silver_path}/day=*")).where(F.col("step") <= self.last_step()).select(*BRONZE_COLUMNS)

    def new_events(self, after: int, upto: int) -> DataFrame:
        """The events that the steps behind ``after`` and up to ``upto`` added; only their files are listed and read."""
        folders = [f for step in range(after + 1, upto + 1) for f in matching_paths(self.spark, f"{self.silver_path}/day=*/step={step}")]
        return self._silver(folders).select(*BRONZE_COLUMNS)

    def _sums(self, step: int) -> DataFrame:
        if step < 0:
            return self.spark.createDataFrame([], SUMS_SCHEMA)
        return self.spark.read.schema(SUMS_SCHEMA).parquet(f"{self.sums_path}/step={step}")

    def gold(self, step: int | None = None) -> DataFrame:
        """Gold as of a step, by default the last complete one."""
        return self._sums(self.last_step() if step is None else step).select(
            "station", (F.col("total_delay") / F.col("num_events")).alias("avg_delay"), "num_events")

    def add(self, events: DataFrame, step: int) -> None:
        """Add bronze rows as a step; rows that silver has already, or that repeat each other, change nothing."""
        arrived = events.select(*BRONZE_COLUMNS).dropDuplicates(EVENT).withColumn("day", event_day()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = [row.day for row in arrived.select("day").distinct().collect()]  # bounded by the dates above
            touched = [f for day in days for f in matching_paths(self.spark, f"{self.silver_path}/day={day}")]
            known = self._silver(touched).where(F.col("step") < step).select("day", *EVENT)
            # Rebalancing by day gives each day few files of a good size, and a day with most events several tasks.
            new = arrived.join(known, ["day", *EVENT], "left_anti").withColumn("step", F.lit(step)).hint("rebalance", "day")
            new.select(*BRONZE_COLUMNS, "day", "step").write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("day", "step").parquet(self.silver_path)
        finally:
            arrived.unpersist()
        sums = self._sums(step - 1).union(station_sums(self.new_events(step - 1, step)))
        overwrite_layer(sums.groupBy("station").agg(
            F.sum("total_delay").alias("total_delay"), F.sum("num_events").alias("num_events")), f"{self.sums_path}/step={step}")

    def refresh(self, source: dict) -> StandingRefresh:
        """Take in the topic's new messages. ``source`` are options of ``read_event_stream``.

        Returns the quality report of the new events, and gold before and after for the stations that have any.
        """
        before = self.last_step()
        bronze_events(read_event_stream(self.spark, source)).writeStream.foreachBatch(self.add).option(
            "checkpointLocation", f"{self.root}/_checkpoints/silver_days").trigger(availableNow=True).start().awaitTermination()
        after = self.last_step()
        gold = self.gold(after)
        overwrite_layer(gold, f"{self.root}/gold")
        old = self.gold(before).toDF("station", "old_avg_delay", "old_num_events")
        changes = gold.join(old, "station", "left").where(~F.col("num_events").eqNullSafe(F.col("old_num_events"))).select(
            "station", "old_avg_delay", "old_num_events", "avg_delay", "num_events")
        return StandingRefresh(validate(self.new_events(before, after), SILVER_RULES), changes)
