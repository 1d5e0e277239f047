"""The station-delay topic as a streaming DataFrame with a binary ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_event_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Subscribe to the topic from its earliest record.

    ``options["format"]`` selects the transport:

    * ``"kafka"`` (default): every other option is passed to the Kafka source
      (``kafka.bootstrap.servers``, ``subscribe``...); ``startingOffsets``
      defaults to ``earliest``.
    * ``"files"``: a landing folder of Parquet files holding the broker's records
      (``path``); each new file is picked up once, in name order, at most
      ``maxFilesPerTrigger`` per micro-batch.

    Only ``value`` is needed downstream; the other record columns are kept for
    bookkeeping.
    """
    opts = dict(options)
    fmt = opts.pop("format", "kafka")
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return spark.readStream.format("kafka").options(**opts).load()
    if fmt == "files":
        from delaylake.sources.tables import FILES_PER_BATCH, STATION_MESSAGE_SCHEMA

        path = opts.pop("path")
        opts.setdefault("maxFilesPerTrigger", FILES_PER_BATCH)
        schema = opts.pop("schema", STATION_MESSAGE_SCHEMA)
        return spark.readStream.schema(schema).options(**opts).parquet(path)
    raise ValueError(f"unknown event stream format: {fmt!r}")
