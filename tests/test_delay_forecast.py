"""Route delay forecasts: what they may depend on, their error on later dates, and a plain Python version of the model."""

from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from delaylake.operators import delay_forecast as df
from delaylake.plans.feature_jobs import forecast_route_delays
from delaylake.plans.workspace import run_folder
from delaylake.sources.tables import WAREHOUSE_FEATURE_SCHEMA, read_table
from tests.helpers import assert_same_multiset, duck, spark_rows


def split(rows):
    return rows.where("event_date < '2026-02-01'"), rows.where("event_date >= '2026-02-01'")


def plain_forecast(history, asked):
    """The same model over lists: hours measured within their route, both drawn towards the average."""
    cells = [(r, int(h) if h and h.isdecimal() else None, y) for _, h, r, y, *_ in set(history) if y is not None]
    by_route, by_hour = defaultdict(list), defaultdict(list)
    for r, _, y in cells:
        by_route[r].append(y)
    for r, h, y in cells:
        by_hour[h].append(y - sum(by_route[r]) / len(by_route[r]))
    hours = {h: sum(x) / (len(x) + 5) for h, x in by_hour.items() if h is not None}
    rest = defaultdict(list)
    for r, h, y in cells:
        rest[r].append(y - hours.get(h, 0))
    mean = sum(map(sum, rest.values())) / len(cells)
    routes = {r: sum(y - mean for y in x) / (len(x) + 1) for r, x in rest.items()}
    keys = {(d, int(h), r) for d, h, r, *_ in asked if d and r and h and h.isdecimal()}
    return [(d, h, r, mean + routes.get(r, 0) + hours.get(h, 0)) for d, h, r in keys]


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_equals_plain_python(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    history, later = ([tuple(r) for r in part.collect()] for part in split(read_table(spark, data_dir, "warehouse_features")))
    assert_same_multiset(spark_rows(forecast_route_delays(spark, data_dir)), plain_forecast(history, later))


def test_beats_route_means(spark, medium):
    history, later = split(read_table(spark, medium, "warehouse_features"))
    errors = df.forecast_errors(df.forecast_delays(df.fit_forecast(history), later), history, later).first()
    _, [(scored,)] = duck("SELECT count(avg_delay_seconds) FROM warehouse_features WHERE event_date >= '2026-02-01' "
                          "AND route_id IS NOT NULL AND event_hour IS NOT NULL", medium)
    assert errors["num_rows"] == scored
    assert errors["forecast_mae"] < 0.97 * errors["route_mean_mae"]


def test_depends_on_history_and_keys_only(spark, small):
    history, later = split(read_table(spark, small, "warehouse_features"))
    changed = later.withColumns({"avg_delay_seconds": F.lit(9e9), "tu_events": F.lit(0), "alerts_count": F.lit(None).cast("int")})
    assert_same_multiset(spark_rows(df.forecast_delays(df.fit_forecast(history.union(history)), changed)),
                         spark_rows(df.forecast_delays(df.fit_forecast(history), later)))


def test_unknown_routes_and_hours_and_no_history(spark):
    history = spark.createDataFrame([("2026-01-01", "08", "A", 10.0, None, None, None), ("2026-01-02", "x", None, float("nan"), None, None, None)],
                                    WAREHOUSE_FEATURE_SCHEMA)
    asked = spark.createDataFrame(
        [("2026-02-01", h, r, None, None, None, None) for h, r in
         (("8", "A"), ("08", "A"), ("99", "new"), ("8.0", "A"), ("", "A"), (None, "A"), ("8", None), ("99999999999", "A"))], WAREHOUSE_FEATURE_SCHEMA)
    expected = [("2026-02-01", 8, "A"), ("2026-02-01", 99, "new")]
    for rows, seconds in ((history, 10.0), (history.limit(0), 0.0)):
        assert_same_multiset(spark_rows(df.forecast_delays(df.fit_forecast(rows), asked)), [(*key, seconds) for key in expected])


def test_fails_without_a_saved_model(spark):
    with pytest.raises(AnalysisException):
        df.load_forecast(spark, run_folder(spark, "no-forecast"))
