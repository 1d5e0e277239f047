"""Landed realtime-feed files as rows of bytes with their fetch time and kind."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.sources.tables import FEED_SNAPSHOT_SCHEMA

# Spark's binaryFile source schema.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# By default Spark looks up each file of a stream in a task of its own, and reads at most 32 files in one task.
SMALL_FILE_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.files.openCostInBytes": "1m",
}


@contextmanager
def many_files_per_task(spark: SparkSession) -> Iterator[None]:
    """While it is open, streams of small files use few tasks, since every task reports to the driver.

    Settings that the session has already are kept.
    """
    ours = {key: value for key, value in SMALL_FILE_SETTINGS.items() if spark.conf.get(key, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def read_feed_snapshots(spark: SparkSession, path: str, feed_kind: str | None = None, stream: bool = False) -> DataFrame:
    """Read a folder of landed snapshot rows (Parquet with the snapshot schema).

    ``feed_kind`` keeps one feed; ``stream=True`` returns a streaming DataFrame
    that picks up new files as they land.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.schema(FEED_SNAPSHOT_SCHEMA).parquet(path)
    if feed_kind is not None:
        df = df.where(F.col("feed_kind") == feed_kind)
    return df


def read_feed_files(
    spark: SparkSession, path: str, feed_kind: str | None = None, glob: str = "*.pb", stream: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read raw protobuf files of one feed; the file's modification time stands for the fetch time.

    Without a ``feed_kind``, ``path`` holds a folder of files for each feed, named after its kind. A stream takes in new
    files however old they are, ``files_per_batch`` at a time.
    """
    reader = spark.readStream if stream else spark.read
    df = reader.format("binaryFile").option("pathGlobFilter", glob)
    if stream:
        # By default Spark's file streams skip files a week older than the newest one they have seen.
        df = df.schema(BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
        if files_per_batch:
            df = df.option("maxFilesPerTrigger", str(files_per_batch))
    if feed_kind is None:
        df = df.option("recursiveFileLookup", "true")
    df = df.load(path)
    return df.select(
        F.xxhash64("path").alias("snapshot_id"),
        (F.lit(feed_kind) if feed_kind else F.element_at(F.split("path", "/"), -2)).alias("feed_kind"),
        F.col("modificationTime").alias("fetched_at"),
        F.col("path").alias("landed_path"),
        "content",
    )
