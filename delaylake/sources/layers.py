"""Lake layer reads: bronze, silver and gold are Parquet folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Parsed station event as the bronze stream appends it.
STATION_EVENT_SCHEMA = "station string, delay_minutes int, timestamp double"
BRONZE_SCHEMA = "station string, delay_minutes int, timestamp double, event_time timestamp"
GOLD_SCHEMA = "station string, avg_delay double, num_events bigint"


#: Where a layer that can be compacted keeps its folders; Spark's own readers pass over names like this.
BATCHES = "_batches"


@dataclass(frozen=True, order=True)
class BatchFolder:
    """Rows of the micro-batches ``first`` to ``last``; of folders with the same range the highest version counts."""

    first: int
    last: int
    version: int

    def within(self, other: BatchFolder) -> bool:
        if (self.first, self.last) == (other.first, other.last):
            return self.version < other.version
        return other.first <= self.first and self.last <= other.last

    def __str__(self) -> str:
        return f"{self.first}-{self.last}-{self.version}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that a pattern like ``/lake/day=*`` finds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [s.getPath().toString() for s in statuses]


def batch_folders(spark: SparkSession, path: str, complete: bool = True) -> list[BatchFolder]:
    """The folders of a layer that can be compacted; unless told otherwise, only those written to the end."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCHES}/*-*-*" + ("/_SUCCESS" if complete else ""))
    statuses = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found) or []
    paths = [s.getPath().getParent() if complete else s.getPath() for s in statuses]
    return sorted(BatchFolder(*map(int, p.getName().split("-"))) for p in paths)


def current_folders(spark: SparkSession, path: str) -> list[BatchFolder]:
    """The complete folders that no wider or newer one replaces: together they hold every row once."""
    current: list[BatchFolder] = []
    for folder in sorted(batch_folders(spark, path), key=lambda f: (f.first, -f.last, -f.version)):
        if not current or not folder.within(current[-1]):
            current.append(folder)
    return current


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """Scan a whole layer folder with the schema stored in its files."""
    folders = current_folders(spark, path)
    return spark.read.parquet(*([f"{path}/{BATCHES}/{f}" for f in folders] or [path]))
