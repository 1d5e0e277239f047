"""Station-flow jobs over the landed ``station_messages`` table.

Each function takes a session and the folder holding the landed tables,
runs one job of the station flow over the whole table and returns its
result as a DataFrame. Jobs that build layers write them under a fresh run
folder (see ``workspace``) and return what was written, read back.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test suite compares each job with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylake.operators import events, metrics, quality
from delaylake.plans import station as lake
from delaylake.plans.workspace import run_folder
from delaylake.sinks.messages import encode_messages, publish_events
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_messages")


def _built_lake(spark: SparkSession, data_dir: str, job: str, upto: str) -> lake.LakePaths:
    """New layers up to bronze or silver, or gold alone."""
    paths = lake.LakePaths.under(run_folder(spark, job))
    if upto == "gold":
        lake.gold_from_messages(_messages(spark, data_dir), paths.gold)
        return paths
    lake.build_bronze(_messages(spark, data_dir), paths.bronze)
    if upto == "silver":
        lake.build_silver(spark, paths.bronze, paths.silver)
    return paths


def parse_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its three typed fields; unparseable bodies give NULLs."""
    parsed = events.parse_events(_messages(spark, data_dir).select("msg_id", "value"), keep=["msg_id"])
    return parsed.select("msg_id", *events.STATION_FIELDS)


def bronze_station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze built in batch and written as Parquet; the folder read back."""
    paths = _built_lake(spark, data_dir, "bronze", "bronze")
    return read_layer(spark, paths.bronze)


def station_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages bronze drops, each with the first reason it fails."""
    return events.message_rejects(_messages(spark, data_dir))


def silver_station_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: bronze with exact duplicate rows collapsed; overwritten in full and read back."""
    paths = _built_lake(spark, data_dir, "silver", "silver")
    return read_layer(spark, paths.silver)


def silver_dedup_whole_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze deduplicated on station, delay and whole-second event time."""
    return metrics.dedup_whole_seconds(events.bronze_events(_messages(spark, data_dir)))


def station_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: mean delay and event count per station; overwritten in full and read back."""
    paths = _built_lake(spark, data_dir, "gold", "gold")
    return read_layer(spark, paths.gold)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver suite's report: one row per rule plus the suite outcome; no row removed."""
    paths = _built_lake(spark, data_dir, "quality", "silver")
    return quality.validate(read_layer(spark, paths.silver), lake.SILVER_RULES)


def silver_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose delay lies outside the suite's 0..60 range: the rows behind its unexpected count."""
    paths = _built_lake(spark, data_dir, "outliers", "silver")
    rule = next(r for r in lake.SILVER_RULES if r.rule == "between")
    return quality.unexpected_rows(read_layer(spark, paths.silver), rule)


def gold_rows_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many gold rows each station has (1 on a correct gold)."""
    paths = _built_lake(spark, data_dir, "gold-check", "gold")
    return metrics.rows_per_key(read_layer(spark, paths.gold), "station")


def lake_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each layer after one refresh: messages, bronze, silver, gold."""
    paths = lake.LakePaths.under(run_folder(spark, "counts"))
    return lake.lake_row_counts(spark, _messages(spark, data_dir), paths)


def gold_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold's schema as read back: position, name, type and nullability per column."""
    paths = _built_lake(spark, data_dir, "gold-schema", "gold")
    return quality.describe_schema(spark, read_layer(spark, paths.gold))


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 gold rows, in no set order."""
    paths = _built_lake(spark, data_dir, "gold-preview", "gold")
    return quality.preview(read_layer(spark, paths.gold))


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold inspection: shows a preview and the schema, returns per-station row counts."""
    paths = _built_lake(spark, data_dir, "check-gold", "gold")
    return lake.check_gold(spark, paths.gold)


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the whole topic, then the hourly refresh; returns the new gold."""
    paths = _built_lake(spark, data_dir, "refresh", "bronze")
    result = lake.refresh_lake(spark, paths)
    result.report.show(truncate=False)
    return result.gold


def encode_station_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events republished as topic messages (no key, JSON body of the three event fields).

    Offline the messages go to a folder; the folder is read back.
    """
    root = run_folder(spark, "encode")
    paths = lake.LakePaths.under(root)
    lake.build_bronze(_messages(spark, data_dir), paths.bronze)
    lake.build_silver(spark, paths.bronze, paths.silver)
    messages = encode_messages(read_layer(spark, paths.silver), events.STATION_FIELDS)
    publish_events(messages, {"format": "files", "path": f"{root}/published"})
    return spark.read.schema("key string, value string").json(f"{root}/published")


def station_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station spelling in gold beside the main spelling of the same name."""
    paths = _built_lake(spark, data_dir, "spellings", "gold")
    return metrics.main_spellings(read_layer(spark, paths.gold))


def ingest_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of the topic: messages received, rejected and resent, new events, and those of an earlier day."""
    parsed = events.parse_events(_messages(spark, data_dir).select("kafka_ts", "value"), keep=["kafka_ts"])
    return metrics.ingest_health(events.with_event_time(parsed).withColumn("reason", events.reject_reason()))


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

# Parsed messages: body text, JSON type of each field, typed values and reject reason.
PARSED_MESSAGES_SQL = """
WITH txt AS (
  SELECT msg_id, kafka_ts, try(decode(value)) AS body FROM station_messages
), valid AS (
  SELECT msg_id, kafka_ts, CASE WHEN json_valid(body) THEN body END AS doc FROM txt
), obj AS (
  SELECT msg_id, kafka_ts, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS body FROM valid
), typed AS (
  SELECT msg_id, kafka_ts, body IS NOT NULL AS is_object,
         json_type(body, '$.station') AS st_t,
         json_type(body, '$.delay_minutes') AS d_t,
         json_type(body, '$.timestamp') AS ts_t,
         body
  FROM obj
)
SELECT msg_id, kafka_ts, is_object,
       CASE WHEN st_t = 'VARCHAR' THEN body ->> '$.station'
            WHEN st_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(body, '$.station')::VARCHAR END AS station,
       CASE WHEN d_t IN ('BIGINT', 'UBIGINT')
             AND (body ->> '$.delay_minutes')::HUGEINT BETWEEN -2147483648 AND 2147483647
            THEN (body ->> '$.delay_minutes')::INTEGER END AS delay_minutes,
       CASE WHEN ts_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (body ->> '$.timestamp')::DOUBLE
            WHEN ts_t = 'VARCHAR' AND body ->> '$.timestamp' = 'NaN' THEN 'NaN'::DOUBLE END AS timestamp
FROM typed
"""

PARSE_STATION_MESSAGES_SQL = f"""
SELECT msg_id, station, delay_minutes, timestamp FROM ({PARSED_MESSAGES_SQL})
"""

BRONZE_STATION_EVENTS_SQL = f"""
SELECT station, delay_minutes, timestamp,
       CASE WHEN trunc(timestamp) BETWEEN -62135596800 AND 253402300799
            THEN to_timestamp(trunc(timestamp)::BIGINT) END AS event_time
FROM ({PARSED_MESSAGES_SQL})
WHERE station IS NOT NULL AND delay_minutes IS NOT NULL AND timestamp IS NOT NULL AND NOT isnan(timestamp)
"""

STATION_MESSAGE_REJECTS_SQL = f"""
SELECT msg_id, kafka_ts,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN station IS NULL THEN 'no_station'
            WHEN delay_minutes IS NULL THEN 'no_delay'
            ELSE 'no_timestamp' END AS reason
FROM ({PARSED_MESSAGES_SQL})
WHERE NOT (is_object AND station IS NOT NULL AND delay_minutes IS NOT NULL
           AND timestamp IS NOT NULL AND NOT isnan(timestamp))
"""

SILVER_STATION_EVENTS_SQL = f"SELECT DISTINCT * FROM ({BRONZE_STATION_EVENTS_SQL})"

SILVER_DEDUP_WHOLE_SECONDS_SQL = f"""
SELECT station, delay_minutes, min(timestamp) AS timestamp, event_time
FROM ({BRONZE_STATION_EVENTS_SQL})
GROUP BY station, delay_minutes, event_time
"""

STATION_GOLD_SQL = f"""
SELECT station, avg(delay_minutes)::DOUBLE AS avg_delay, count(*) AS num_events
FROM ({SILVER_STATION_EVENTS_SQL})
GROUP BY station
"""

SILVER_QUALITY_REPORT_SQL = f"""
WITH s AS (
  SELECT count(*) AS e, count(*) FILTER (WHERE delay_minutes IS NULL) AS n,
         count(*) FILTER (WHERE delay_minutes < 0 OR delay_minutes > 60) AS u
  FROM ({SILVER_STATION_EVENTS_SQL})
)
SELECT 'column_exists' AS rule, 'station' AS "column", true AS success,
       NULL::BIGINT AS element_count, NULL::BIGINT AS null_count, NULL::BIGINT AS unexpected_count,
       (u = 0) AS suite_success FROM s
UNION ALL
SELECT 'between', 'delay_minutes', u = 0, e, n, u, u = 0 FROM s
"""

SILVER_DELAY_OUTLIERS_SQL = f"""
SELECT * FROM ({SILVER_STATION_EVENTS_SQL}) WHERE delay_minutes < 0 OR delay_minutes > 60
"""

GOLD_ROWS_PER_STATION_SQL = f"""
SELECT station, count(*) AS count FROM ({STATION_GOLD_SQL}) GROUP BY station
"""

LAKE_ROW_COUNTS_SQL = f"""
SELECT 'messages' AS layer, (SELECT count(*) FROM station_messages) AS row_count
UNION ALL SELECT 'bronze', (SELECT count(*) FROM ({BRONZE_STATION_EVENTS_SQL}))
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({SILVER_STATION_EVENTS_SQL}))
UNION ALL SELECT 'gold', (SELECT count(*) FROM ({STATION_GOLD_SQL}))
"""

# Gold's columns as read back from Parquet (every column nullable there).
GOLD_SCHEMA_SQL = """
SELECT * FROM (VALUES (1, 'station', 'string', true), (2, 'avg_delay', 'double', true),
                      (3, 'num_events', 'bigint', true)) AS t(position, column_name, data_type, nullable)
"""

STATION_SPELLINGS_SQL = rf"""
WITH named AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(station)), '[\s\x0B\x{{85}}\p{{Z}}]+', ' ', 'g')) AS name
  FROM ({STATION_GOLD_SQL})
)
SELECT station, first_value(station) OVER (PARTITION BY name ORDER BY num_events DESC, station) AS main_station, num_events
FROM named
"""

INGEST_HEALTH_BY_DAY_SQL = f"""
WITH m AS (
  SELECT timezone('UTC', kafka_ts)::DATE AS arrival_date, station, delay_minutes, timestamp, kafka_ts,
         NOT coalesce(is_object AND station IS NOT NULL AND delay_minutes IS NOT NULL
                      AND timestamp IS NOT NULL AND NOT isnan(timestamp), false) AS rejected
  FROM ({PARSED_MESSAGES_SQL})
), ranked AS (
  SELECT *, NOT rejected AND row_number() OVER (
    PARTITION BY rejected, station, delay_minutes, timestamp ORDER BY kafka_ts) = 1 AS is_new
  FROM m
)
SELECT arrival_date, count(*) AS messages, count(*) FILTER (WHERE rejected) AS rejected,
       count(*) FILTER (WHERE NOT rejected AND NOT is_new) AS resent, count(*) FILTER (WHERE is_new) AS new_events,
       count(*) FILTER (WHERE is_new AND trunc(timestamp) BETWEEN -62135596800 AND 253402300799
                        AND trunc(timestamp) < epoch(arrival_date)) AS late_events
FROM ranked GROUP BY arrival_date
"""
