"""Daily delay summaries of bounded size that merge into weeks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.functions.timefmt import utc_date

#: Size of a quantile sketch: ranks are off by about 0.3 percentage points, in merged sketches too.
SKETCH_SIZE = 1000


def daily_summaries(events: DataFrame) -> DataFrame:
    """One row per ``station`` and UTC ``day`` of the event time, with ``num_events`` and a quantile ``sketch`` of the delays."""
    return events.where("event_time IS NOT NULL").groupBy("station", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("num_events"), F.kll_sketch_agg_bigint(F.col("delay_minutes").cast("long"), SKETCH_SIZE).alias("sketch"))


def delay_percentiles(summaries: DataFrame) -> DataFrame:
    """Median and 90th percentile of each station's delays per day, week (from Monday) and month, from daily summaries."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("starts_on")) for p in ("week", "month")],
                      F.struct(F.lit("day").alias("period"), F.col("day").alias("starts_on")))
    merged = summaries.select("station", F.inline(periods), "num_events", "sketch").groupBy("station", "period", "starts_on").agg(
        F.sum("num_events").alias("num_events"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    delay = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).cast("int")
    return merged.select("station", "period", "starts_on", "num_events", delay(0.5).alias("p50_delay"), delay(0.9).alias("p90_delay"))
