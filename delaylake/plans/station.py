"""Station flow: raw topic messages -> bronze -> silver -> gold, with checks.

The batch jobs rebuild silver and gold in full from everything in bronze, so
late events are never dropped: they are counted by the next refresh. Each
layer is written and read back, which cuts lineage at every layer boundary.
Row counts are gathered as write-time metrics, not extra scans.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from delaylake.operators import events, metrics, quality
from delaylake.sinks.layers import overwrite_layer
from delaylake.sources.layers import read_layer

log = logging.getLogger(__name__)

# The silver suite: station column present, delay within 0..60 minutes.
SILVER_RULES = [quality.expect_column("station"), quality.expect_between("delay_minutes", 0, 60)]


@dataclass(frozen=True)
class LakePaths:
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LakePaths":
        return cls(bronze=f"{root}/bronze", silver=f"{root}/silver", gold=f"{root}/gold")


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    obs = Observation(name)
    overwrite_layer(df.observe(obs, F.count(F.lit(1)).alias("n")), path)
    return int(obs.get["n"])


def build_bronze(messages: DataFrame, bronze_path: str) -> int:
    """Batch form of the bronze stream: parse, drop incomplete, add event time; overwrite the folder."""
    return _write_counted(events.bronze_events(messages), bronze_path, "bronze_rows")


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> int:
    """Silver: bronze with rows equal in every column collapsed to one; overwritten in full."""
    return _write_counted(metrics.deduplicate(read_layer(spark, bronze_path)), silver_path, "silver_rows")


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> int:
    """Gold: mean delay and event count per station over silver; overwritten in full."""
    return _write_counted(metrics.station_metrics(read_layer(spark, silver_path)), gold_path, "gold_rows")


def gold_from_messages(messages: DataFrame, gold_path: str) -> int:
    """Gold straight from raw messages in one plan, for jobs that need no other layer; equal to the three steps above."""
    silver = metrics.deduplicate(events.bronze_events(messages))
    return _write_counted(metrics.station_metrics(silver), gold_path, "gold_rows")


@dataclass
class RefreshResult:
    report: DataFrame
    gold: DataFrame | None
    gold_counts: DataFrame | None
    row_counts: dict = field(default_factory=dict)


def refresh_lake(
    spark: SparkSession,
    paths: LakePaths,
    rules: list[quality.Rule] | None = None,
    stop_on_failure: bool = False,
) -> RefreshResult:
    """Hourly refresh: silver from all of bronze, validate silver, gold from silver, gold row check.

    A failed suite is logged and gold is still rebuilt, unless
    ``stop_on_failure`` is set, in which case gold is left as it was.
    """
    counts = {"silver": build_silver(spark, paths.bronze, paths.silver)}
    silver = read_layer(spark, paths.silver)
    report = quality.validate(silver, rules if rules is not None else SILVER_RULES)
    suite_ok = bool(report.first()["suite_success"])
    if stop_on_failure and not suite_ok:
        log.warning("silver quality suite failed; gold left untouched")
        return RefreshResult(report, None, None, counts)
    counts["gold"] = build_gold(spark, paths.silver, paths.gold)
    gold = read_layer(spark, paths.gold)
    return RefreshResult(report, gold, metrics.rows_per_key(gold, "station"), counts)


def check_gold(spark: SparkSession, gold_path: str, show: bool = True) -> DataFrame:
    """Inspect gold: show 20 rows and the schema; return per-station row counts (not asserted)."""
    gold = read_layer(spark, gold_path)
    if show:
        quality.preview(gold).show(truncate=False)
        quality.describe_schema(spark, gold).show(truncate=False)
    return metrics.rows_per_key(gold, "station")


def lake_row_counts(
    spark: SparkSession, messages: DataFrame, paths: LakePaths
) -> DataFrame:
    """Run one full refresh from raw messages and report each layer's row count.

    Counts are metrics observed while each layer is written, so no layer is
    scanned a second time to count it.
    """
    obs = Observation("messages")
    observed = messages.observe(obs, F.count(F.lit(1)).alias("n"))
    bronze = build_bronze(observed, paths.bronze)
    silver = build_silver(spark, paths.bronze, paths.silver)
    gold = build_gold(spark, paths.silver, paths.gold)
    rows = [("messages", int(obs.get["n"])), ("bronze", bronze), ("silver", silver), ("gold", gold)]
    return spark.createDataFrame(rows, "layer string, row_count bigint")
