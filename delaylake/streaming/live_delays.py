"""Every station's mean delay per day, kept up to date while messages stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaylake.operators.events import bronze_events
from delaylake.operators.metrics import station_days
from delaylake.sources.layers import matching_paths

KEY = ["station", "event_day"]
SCHEMA = "station string, event_day date, avg_delay double, num_events bigint, whole boolean, batch bigint"
#: Every so many micro-batches one writes all stations and days, so that readers open no folder before it.
WHOLE_EVERY = 500


def live_station_delays(
    raw_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, whole_every: int = WHOLE_EVERY
) -> StreamingQuery:
    """Count each event once, however late or often it comes, and write the days that each micro-batch changes.

    There is no watermark, so no message is dropped for lateness; the price is a state that keeps every distinct event.
    Give the session the RocksDB state store where that outgrows memory. A micro-batch overwrites its own folder, so one
    that is repeated after a failure counts nothing twice. Every ``whole_every``-th writes all days, changed or not; folders
    before the last of these are no longer read and may be removed.
    """
    events = bronze_events(raw_stream).where("event_time IS NOT NULL").dropDuplicates(["station", "delay_minutes", "timestamp"])

    def write(changed: DataFrame, batch: int) -> None:
        whole = batch % whole_every == whole_every - 1
        if whole:
            now = changed.select(*KEY, "avg_delay", "num_events", F.lit(batch).alias("batch"))
            changed = _last(_written(changed.sparkSession, path, batch).union(now))
        changed.write.mode("overwrite").parquet(f"{path}/whole={str(whole).lower()}/batch={batch}")

    return (
        station_days(events).writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start()
    )


def _written(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The rows of the last complete micro-batch that wrote all days, and of those after it; only ``before`` one if given."""
    done = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{path}/whole=*/batch=*/_SUCCESS")]
    batches = {p: int(p.rpartition("=")[2]) for p in done}
    batches = {p: n for p, n in batches.items() if before is None or n < before}
    start = max((n for p, n in batches.items() if "/whole=true/" in p), default=0)
    folders = [p for p, n in batches.items() if n >= start]
    rows = spark.read.schema(SCHEMA).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    return rows.drop("whole")


def _last(rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("avg_delay", "num_events"), "batch").alias("last")
    return rows.groupBy(*KEY).agg(last).select(*KEY, "last.avg_delay", "last.num_events")


def read_live_delays(spark: SparkSession, path: str) -> DataFrame:
    """Each station and day once, with its last values; also while the stream runs."""
    return _last(_written(spark, path))
