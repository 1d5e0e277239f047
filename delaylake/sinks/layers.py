"""Lake layer writes and the streaming Parquet append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def overwrite_layer(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole layer folder with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_layer(df: DataFrame, path: str) -> None:
    writer = df.write.mode("append")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder, resuming from ``checkpoint``.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword set; the default is a
    micro-batch every 5 seconds, ``{"availableNow": True}`` drains what is
    there and stops (backfills, tests).

    A fresh checkpoint over a sink that already holds a stream's output would
    make Spark skip batch ids the sink log has seen, so that pairing is refused.
    """
    spark = stream.sparkSession
    if not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets") and path_exists(
        spark, f"{path.rstrip('/')}/_spark_metadata"
    ):
        raise ValueError(
            f"sink {path} already holds streamed output but checkpoint {checkpoint} is new; "
            "resume with the sink's own checkpoint or write to a new folder"
        )
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
