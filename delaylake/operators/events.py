"""Station messages: decoding, parsing, completeness and event time.

All of it is narrow, JVM-side column work: one JSON parse per message, no
shuffle, so the same functions serve a batch scan and a micro-batch stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.functions import json_fields as jf
from delaylake.functions.timefmt import epoch_seconds_to_instant

STATION_FIELDS = ["station", "delay_minutes", "timestamp"]
BRONZE_COLUMNS = ["station", "delay_minutes", "timestamp", "event_time"]

# Reasons a message does not reach bronze, in the order they are tested.
REJECT_REASONS = ("not_object", "no_station", "no_delay", "no_timestamp")


def decode_value(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text (invalid bytes become U+FFFD)."""
    return jf.utf8_text(F.col(value) if isinstance(value, str) else value)


def parse_events(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse each body into ``station``, ``delay_minutes`` and ``timestamp``.

    Fields are read independently and on their JSON type: station is a JSON
    string as written or a number's text; delay_minutes a 32-bit JSON integer;
    timestamp a JSON number or the text "NaN". Anything else is NULL, and a body
    that is not exactly a JSON object gives three NULLs. Adds ``is_object``.
    No row is dropped.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != value]
    text = df.select(*keep, decode_value(value).alias("_text"))
    parsed = text.select(*keep, "_text", jf.parse_object(F.col("_text"), STATION_FIELDS).alias("_msg"))
    msg = F.col("_msg")
    whole = F.col("is_object")
    typed = parsed.select(*keep, "_msg", "_text", jf.is_object(msg, F.col("_text")).alias("is_object")).select(
        *keep,
        F.when(whole, jf.text_or_number(msg["station"], F.col("_text"), "station")).alias("station"),
        F.when(whole, jf.int32(msg["delay_minutes"])).alias("delay_minutes"),
        F.when(whole, jf.double_or_nan_text(msg["timestamp"])).alias("timestamp"),
        "is_object",
    )
    # The one-row generator is an optimizer boundary: filters on the parsed
    # fields stay above it instead of being rewritten into copies of the
    # JSON parse, so every body is parsed exactly once. It only packs columns
    # computed below it.
    packed = F.struct(*[F.col(c) for c in (*STATION_FIELDS, "is_object")])
    return typed.select(*keep, F.inline(F.array(packed)))


def reject_reason() -> Column:
    """First reason a parsed message is incomplete, NULL when it is kept."""
    return (
        F.when(~F.col("is_object"), F.lit("not_object"))
        .when(F.col("station").isNull(), F.lit("no_station"))
        .when(F.col("delay_minutes").isNull(), F.lit("no_delay"))
        .when(F.col("timestamp").isNull() | F.isnan("timestamp"), F.lit("no_timestamp"))
    )


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Keep events whose three fields are set and whose timestamp is not NaN; an empty station stays."""
    return parsed.where(
        F.col("station").isNotNull()
        & F.col("delay_minutes").isNotNull()
        & F.col("timestamp").isNotNull()
        & ~F.isnan("timestamp")
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time``: epoch seconds truncated toward zero, as a UTC instant (NULL out of range)."""
    return df.withColumn("event_time", epoch_seconds_to_instant(F.col("timestamp")))


def bronze_events(messages: DataFrame, value: str = "value") -> DataFrame:
    """Raw messages to bronze rows: parse, drop incomplete, add event time."""
    parsed = parse_events(messages.select(value), value=value, keep=[])
    return with_event_time(drop_incomplete(parsed)).select(*BRONZE_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages bronze drops, with the first reason each fails (msg_id, kafka_ts, reason)."""
    parsed = parse_events(messages.select("msg_id", "kafka_ts", "value"), keep=["msg_id", "kafka_ts"])
    return parsed.select("msg_id", "kafka_ts", reject_reason().alias("reason")).where(F.col("reason").isNotNull())
