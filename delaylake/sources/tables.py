"""Schemas and readers of the raw tables the lake's jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw record of the station-delay topic as the broker delivers it.
STATION_MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"
)
# One landed realtime-feed file.
FEED_SNAPSHOT_SCHEMA = (
    "snapshot_id bigint, feed_kind string, fetched_at timestamp, landed_path string, content binary"
)
# Route-hour feature rows as a warehouse holds them.
WAREHOUSE_FEATURE_SCHEMA = (
    "event_date string, event_hour string, route_id string, avg_delay_seconds double, "
    "max_delay_seconds double, tu_events int, alerts_count int"
)
# Requests received by the prediction service.
PREDICTION_REQUEST_SCHEMA = "request_id bigint, received_at timestamp, num_events bigint, caller string"
# The training run log.
MODEL_RUN_SCHEMA = (
    "run_ts timestamp, model_name string, source_table string, rows_seen bigint, mae double, artifact_path string"
)

TABLE_SCHEMAS = {
    "station_messages": STATION_MESSAGE_SCHEMA,
    "feed_snapshots": FEED_SNAPSHOT_SCHEMA,
    "warehouse_features": WAREHOUSE_FEATURE_SCHEMA,
    "prediction_requests": PREDICTION_REQUEST_SCHEMA,
    "model_runs": MODEL_RUN_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<data_dir>/<name>.parquet``) with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def table_stream_location(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Where a file stream over a landed table looks: ``path`` plus, for a one-file table, a name filter.

    A table landed as a folder of files is streamed as that folder; a table
    landed as one file is streamed from its parent folder, filtered to its name.
    """
    path = table_path(data_dir, name)
    if _is_directory(spark, path):
        return {"path": path}
    return {"path": data_dir.rstrip("/"), "pathGlobFilter": f"{name}.parquet"}


#: A backlog is read in micro-batches of at most so many files, so that a failure repeats one of them only.
FILES_PER_BATCH = 1000


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table as a file stream with its fixed schema; new files are picked up as they land."""
    loc = table_stream_location(spark, data_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if "pathGlobFilter" in loc:
        reader = reader.option("pathGlobFilter", loc["pathGlobFilter"])
    return reader.parquet(loc["path"])
