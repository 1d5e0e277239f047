"""Models fitted from daily sums equal least squares over the rows of their window."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.operators import rolling_model as rm
from delaylake.plans.feature_jobs import rolling_route_hour_model
from delaylake.sources.tables import WAREHOUSE_FEATURE_SCHEMA, read_table


def refit(rows, last_day, days):
    """Terms and error by numpy over the window's rows, with a column for each route."""
    first = last_day - dt.timedelta(days - 1)
    rows = [r for r in rows if r[0] and str(first) <= r[0] <= str(last_day)]
    whole = lambda x: 0.0 if x is None or x != x else float(x)
    routes = sorted({r[2] or "0" for r in rows})
    x = np.array([[whole(r[4]), whole(r[5]), whole(r[6]), whole(r[1]), *[(r[2] or "0") == k for k in routes]] for r in rows], float)
    y = np.array([whole(r[3]) for r in rows])
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    return len(rows), found[:4], np.sqrt(np.mean((y - x @ found) ** 2))


def by_day(fitted):
    found = {}
    for r in fitted.collect():
        found.setdefault(r.last_day, (r.num_rows, {}, r.rmse))[1][r.term] = r.estimate
    return found


def assert_refitted(found, rows, days, every=1):
    assert found
    for day in sorted(found)[::every]:
        n, terms, rmse = found[day]
        expected = refit(rows, day, days)
        assert n == expected[0]
        assert [terms[t] for t in rm.TERMS] == pytest.approx(expected[1], rel=1e-6, abs=1e-6)
        assert rmse == pytest.approx(expected[2], rel=1e-6, abs=1e-6)


def test_equals_a_refit_of_each_window(spark, medium):
    rows = [tuple(r) for r in read_table(spark, medium, "warehouse_features").collect()]
    found = by_day(rolling_route_hour_model(spark, medium))
    assert {str(d) for d in found} == {r[0] for r in rows if r[0]}
    assert_refitted(found, rows, 28, every=30)


def test_a_day_loaded_anew_replaces_its_sums(spark, medium, tmp_path):
    path = str(tmp_path / "sums")
    history = read_table(spark, medium, "warehouse_features").where("event_date >= '2026-02-01'")
    day = F.col("event_date") == "2026-02-20"
    rm.save_daily_sums(history, path)
    changed = history.where(day).withColumn("avg_delay_seconds", F.col("avg_delay_seconds") * 3 + 10)
    rm.save_daily_sums(changed, path)
    rows = [tuple(r) for r in history.where(~day).union(changed).collect()]
    found = by_day(rm.fit_windows(rm.load_daily_sums(spark, path), 7, since="2026-02-19"))
    assert min(found) == dt.date(2026, 2, 19)
    assert_refitted(found, rows, 7, every=3)


def test_empty_and_constant_input(spark, tmp_path):
    assert rm.fit_windows(rm.daily_sums(spark.createDataFrame([], WAREHOUSE_FEATURE_SCHEMA))).isEmpty()
    rows = [("2026-01-01", "08", "R", 5.0, 1.0, 1, 1), ("2026-01-01", "08", "R", 7.0, 1.0, 1, 1), (None, "08", "R", 9.0, 2.0, 1, 1)]
    found = by_day(rm.fit_windows(rm.daily_sums(spark.createDataFrame(rows, WAREHOUSE_FEATURE_SCHEMA))))
    assert found == {dt.date(2026, 1, 1): (2, dict.fromkeys(rm.TERMS, 0.0), 1.0)}
