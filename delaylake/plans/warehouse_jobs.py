"""Warehouse exchange jobs: gold and route-hour features loaded over JDBC and read back.

Connection options come from the session (``spark.delaylake.warehouse.url``
plus optional ``.user``, ``.password`` and ``.driver``). Without them a
local session uses an in-process Derby memory database as the stand-in
warehouse, one fresh database per run.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators.feeds import route_hour_features
from delaylake.operators.warehouse import ROUTE_HOUR_TABLE
from delaylake.plans.feed_jobs import read_events, write_normalized_events
from delaylake.plans.station import LakePaths, gold_from_messages
from delaylake.plans.station_jobs import STATION_GOLD_SQL
from delaylake.plans.workspace import run_folder
from delaylake.sinks.warehouse import ROUTE_HOUR_COLUMN_TYPES, load_warehouse, load_warehouse_typed
from delaylake.sources.layers import read_layer
from delaylake.sources.tables import read_table
from delaylake.sources.warehouse import read_warehouse

log = logging.getLogger(__name__)

_CONF = "spark.delaylake.warehouse"
STAND_IN_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def warehouse_options(spark: SparkSession) -> dict:
    """JDBC options of the session's warehouse, or a fresh in-process stand-in on a local session."""
    url = spark.conf.get(f"{_CONF}.url", None)
    if url:
        opts = {"url": url}
        for key in ("user", "password", "driver"):
            value = spark.conf.get(f"{_CONF}.{key}", None)
            if value:
                opts[key] = value
        return opts
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF}.url to the warehouse's JDBC URL")
    return {"url": f"jdbc:derby:memory:delaylake_{uuid.uuid4().hex};create=true", "driver": STAND_IN_DRIVER}


def read_table_back(spark: SparkSession, options: dict, table: str, columns: list[str], count: str, loaded: int) -> DataFrame:
    """A loaded table, read in ranges of the numeric column ``count``; one for every 100,000 rows loaded, 2 to 64."""
    ranges = min(64, max(2, loaded // 100_000))
    return read_warehouse(spark, options, table, columns, partition_column=count, num_partitions=ranges)


def gold_for_loading(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    paths = LakePaths.under(run_folder(spark, job))
    gold_from_messages(read_table(spark, data_dir, "station_messages"), paths.gold)
    return read_layer(spark, paths.gold)


def load_gold_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold appended to a warehouse table with gold's own schema; the table read back with the load count."""
    gold = gold_for_loading(spark, data_dir, "load-gold")
    options = warehouse_options(spark)
    loaded = load_warehouse(gold, options, "station_metrics_gold")
    back = read_table_back(spark, options, "station_metrics_gold", ["station", "avg_delay", "num_events"], "num_events", loaded)
    return back.select("*", F.lit(loaded).cast("bigint").alias("loaded"))


def load_route_hour_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every warehouse feature row conformed and appended to a newly created typed table, read back."""
    options = warehouse_options(spark)
    rows = read_table(spark, data_dir, "warehouse_features")
    loaded = load_warehouse_typed(rows, options, "route_hour_features", ROUTE_HOUR_TABLE, ROUTE_HOUR_COLUMN_TYPES)
    log.info("loaded %d rows into route_hour_features", loaded)
    back = read_table_back(spark, options, "route_hour_features", [n for n, _ in ROUTE_HOUR_TABLE], "tu_events", loaded)
    return back.select(*[F.col(n).cast(t).alias(n) for n, t in ROUTE_HOUR_TABLE])


def feeds_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feeds normalized, aggregated into route-hour features, conformed and appended to the warehouse."""
    root = run_folder(spark, "feeds-to-warehouse")
    write_normalized_events(read_table(spark, data_dir, "feed_snapshots"), f"{root}/events")
    features = route_hour_features(read_events(spark, f"{root}/events"))
    options = warehouse_options(spark)
    loaded = load_warehouse_typed(features, options, "route_hour_features", ROUTE_HOUR_TABLE, ROUTE_HOUR_COLUMN_TYPES)
    log.info("loaded %d rows into route_hour_features", loaded)
    back = read_table_back(spark, options, "route_hour_features", [n for n, _ in ROUTE_HOUR_TABLE], "tu_events", loaded)
    return back.select(*[F.col(n).cast(t).alias(n) for n, t in ROUTE_HOUR_TABLE])


# --- The same results in DuckDB SQL over the raw tables -------------------------------------

LOAD_ROUTE_HOUR_WAREHOUSE_SQL = """
SELECT event_date, event_hour, route_id,
       CASE WHEN avg_delay_seconds IS NULL OR isnan(avg_delay_seconds) THEN 0.0 ELSE avg_delay_seconds END
         AS avg_delay_seconds,
       CASE WHEN max_delay_seconds IS NULL OR isnan(max_delay_seconds) THEN 0.0 ELSE max_delay_seconds END
         AS max_delay_seconds,
       coalesce(tu_events, 0)::BIGINT AS tu_events,
       coalesce(alerts_count, 0)::BIGINT AS alerts_count
FROM warehouse_features
"""

LOAD_GOLD_WAREHOUSE_SQL = f"""
WITH g AS ({STATION_GOLD_SQL})
SELECT station, avg_delay, num_events, (SELECT count(*) FROM g) AS loaded FROM g
"""
