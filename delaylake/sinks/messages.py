"""Topic messages: JSON encoding and publishing (Kafka, or a folder offline)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Producer settings of the station topic: every replica acknowledges, 3 retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def json_body(*cols: Column | str) -> Column:
    """UTF-8 JSON object text of the given columns, null fields written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_messages(df: DataFrame, value_columns: list[Column | str], key: Column | str | None = None) -> DataFrame:
    """One message per row: ``key`` (string or NULL) and ``value`` (JSON text)."""
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.cast("string").alias("key"), json_body(*value_columns).alias("value"))


def publish_events(messages: DataFrame, options: dict) -> int:
    """Write ``key``/``value`` messages and return how many were written.

    ``options["format"]``: ``"kafka"`` (default) writes to the topic with the
    remaining options plus ``acks=all`` and 3 retries; ``"files"`` writes JSON
    lines to ``options["path"]`` instead (offline republishing).
    """
    opts = dict(options)
    fmt = opts.pop("format", "kafka")
    obs = Observation("published")
    counted = messages.observe(obs, F.count(F.lit(1)).alias("n"))
    if fmt == "kafka":
        merged = {**PRODUCER_OPTIONS, **opts}
        counted.write.format("kafka").options(**merged).save()
    elif fmt == "files":
        path = opts.pop("path")
        counted.write.mode(opts.pop("mode", "append")).json(path)
    else:
        raise ValueError(f"unknown message sink format: {fmt!r}")
    return int(obs.get["n"])
