"""The route-hour model over any run of days, from sums kept for each day.

Least squares needs only sums of products of the columns. These are kept per day and route, so moving the training window by a
day adds one day's sums and leaves out another's, and no earlier row is read again. A day that is loaded anew replaces its own
sums alone. Each route has a level of its own, taken out by measuring its rows from their mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.executors import ensure_importable
from delaylake.operators.formula_model import ROUTE_HOUR_LABEL, ROUTE_HOUR_NUMERIC, solve_terms
from delaylake.operators.models import fill_missing

TERMS = [*ROUTE_HOUR_NUMERIC, "event_hour"]
#: The columns whose products are summed; the label comes last.
COLUMNS = [*TERMS, ROUTE_HOUR_LABEL]
PAIRS = list(combinations_with_replacement(COLUMNS, 2))
SUMS = ["num_rows", *COLUMNS, *[f"{a} x {b}" for a, b in PAIRS]]
SUMS_SCHEMA = ", ".join(["route_id string", *[f"`{c}` double" for c in SUMS], "day date"])
FITTED = "last_day date, num_rows long, term string, estimate double, rmse double"


def daily_sums(rows: DataFrame) -> DataFrame:
    """Sums of the columns and of their products for each ``day`` and route; rows without a date are left out.

    Rows are zero-filled first, and the hour enters as a number, as in the formula model.
    """
    numbers = fill_missing(rows).select(
        F.col("event_date").try_cast("date").alias("day"), "route_id", F.lit(1.0).alias("num_rows"),
        F.coalesce(F.col("event_hour").try_cast("int"), F.lit(0)).cast("double").alias("event_hour"),
        *[F.col(c).cast("double").alias(c) for c in COLUMNS if c != "event_hour"]).where("day IS NOT NULL")
    products = {f"{a} x {b}": F.col(a) * F.col(b) for a, b in PAIRS}
    return numbers.withColumns(products).groupBy("route_id", "day").agg(*[F.sum(f"`{c}`").alias(c) for c in SUMS])


def save_daily_sums(rows: DataFrame, path: str) -> None:
    """Keep the sums of the days in ``rows``, which must hold each of its days whole; other days stay as they are."""
    daily_sums(rows).hint("rebalance", "day").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def load_daily_sums(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMS_SCHEMA).parquet(path)


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.to_dict("records"):
            within, total = (np.empty((len(COLUMNS), len(COLUMNS))) for _ in range(2))
            for a, b in PAIRS:
                at = COLUMNS.index(a), COLUMNS.index(b)
                within[at] = within[at[::-1]] = row[f"within {a} x {b}"]
                total[at] = total[at[::-1]] = row[f"{a} x {b}"]
            estimates = solve_terms(within, total)
            rest = np.append(-estimates, 1.0)
            rmse = np.sqrt(max(0.0, rest @ within @ rest) / row["num_rows"])
            found += [(row["last_day"], int(row["num_rows"]), t, e, rmse) for t, e in zip(TERMS, estimates, strict=True)]
        yield pd.DataFrame(found, columns=["last_day", "num_rows", "term", "estimate", "rmse"])


def fit_windows(sums: DataFrame, days: int = 28, since: str | None = None) -> DataFrame:
    """The model of every window of ``days`` days that ends on a day with rows, from ``since`` on if given.

    Returns ``last_day``, ``num_rows``, ``term``, ``estimate`` and ``rmse``, the window's root mean square error. A column that
    never varies within a route gets zero.
    """
    ensure_importable(sums.sparkSession)
    if since:
        sums = sums.where(F.col("day") > F.date_sub(F.lit(since).cast("date"), days))
    ends = sums.select(F.col("day").alias("last_day")).distinct()
    if since:
        ends = ends.where(F.col("last_day") >= F.lit(since).cast("date"))
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    routes = sums.withColumn("last_day", reached).join(ends, "last_day").groupBy("last_day", "route_id").agg(
        *[F.sum(f"`{c}`").alias(c) for c in SUMS])
    within = {f"within {a} x {b}": F.col(f"`{a} x {b}`") - F.col(a) * F.col(b) / F.col("num_rows") for a, b in PAIRS}
    windows = routes.withColumns(within).groupBy("last_day").agg(
        F.sum("num_rows").alias("num_rows"), *[F.sum(f"`{c}`").alias(c) for p in PAIRS for c in (" x ".join(p), "within " + " x ".join(p))])
    return windows.mapInPandas(_fit, FITTED)
