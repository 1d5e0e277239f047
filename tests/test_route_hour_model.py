import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylake.operators import formula_model as models
from delaylake.plans import feature_jobs as fjobs
from tests.helpers import assert_matches_sql, assert_same_multiset, spark_rows

NUMERIC = ["max_delay_seconds", "tu_events", "alerts_count"]


def _zero_filled(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW warehouse_features AS SELECT * FROM read_parquet('{data_dir}/warehouse_features.parquet')")
    return con.execute(fjobs.FILL_MISSING_FEATURES_SQL).fetchall()


def _design(rows, levels):
    """Design matrix of the formula: intercept, numerics, hour, then non-baseline levels of date and route."""
    x = []
    for r in rows:
        date, hour, route = r[0], r[1], r[2]
        try:
            hour_num = int(hour)
        except ValueError:
            hour_num = 0
        vec = [1.0, float(r[4]), float(r[5]), float(r[6]), float(hour_num)]
        vec += [1.0 if date == lv else 0.0 for lv in levels["event_date"]]
        vec += [1.0 if route == lv else 0.0 for lv in levels["route_id"]]
        x.append(vec)
    return np.array(x)


def _least_squares_fit(data_dir):
    rows = _zero_filled(data_dir)
    levels = {
        "event_date": sorted({r[0] for r in rows})[1:],
        "route_id": sorted({r[2] for r in rows})[1:],
    }
    x = _design(rows, levels)
    y = np.array([float(r[3]) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    names = ["intercept"] + NUMERIC + ["event_hour"]
    names += [f"event_date={lv}" for lv in levels["event_date"]] + [f"route_id={lv}" for lv in levels["route_id"]]
    return dict(zip(names, beta)), levels, rows


def test_formula_example(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 3.0), ("a", 2.0, 5.0), ("b", 1.0, 13.0), ("b", 3.0, 17.0), ("c", 2.0, 25.0)],
        "r string, x double, y double",
    )
    model = models.fit_formula_model(df, label="y", numeric=["x"], ordinal=[], categorical=["r"])
    terms = dict(models.formula_terms(model).collect())
    assert terms == pytest.approx({"intercept": 1.0, "x": 2.0, "r=b": 10.0, "r=c": 20.0})
    unseen = spark.createDataFrame([("z", 1.0, None)], "r string, x double, y double")
    assert models.score_features(model, unseen).first()["predicted_avg_delay"] == pytest.approx(3.0)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_fill_missing_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    df = fjobs.fill_missing_features(spark, data_dir)
    assert all(r == 0 for r in df.select([df[c].isNull().cast("int") for c in df.columns]).groupBy().sum().first())
    assert_matches_sql(df, fjobs.FILL_MISSING_FEATURES_SQL, data_dir)


def test_fit_matches_least_squares(spark, medium):
    expected, _, _ = _least_squares_fit(medium)
    got = {r["term"]: r["estimate"] for r in fjobs.fit_route_hour_model(spark, medium).collect()}
    assert set(got) == set(expected)
    for term, value in expected.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-6), term


def test_scoring_matches_least_squares(spark, medium):
    beta, levels, rows = _least_squares_fit(medium)
    coef = np.array(list(beta.values()))
    expected = [tuple(r) + (float(p),) for r, p in zip(rows, _design(rows, levels) @ coef)]
    got = spark_rows(fjobs.score_route_hour_features(spark, medium))
    assert_same_multiset(got, expected, places=5, context="scores")


def test_formula_without_categories(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (4.0, 9.0)], "x double, y double")
    model = models.fit_formula_model(df, label="y", numeric=["x"], ordinal=[], categorical=[])
    assert dict(models.formula_terms(model).collect()) == pytest.approx({"intercept": 1.0, "x": 2.0})


def test_many_levels_fit_exactly(spark):
    level = F.col("id") % 6000
    day = F.floor(F.col("id") / 6000) % 3
    x = F.pmod(F.xxhash64("id"), F.lit(1000)) / 10
    df = spark.range(30_000).select(
        F.format_string("r%04d", level).alias("r"), F.format_string("d%d", day).alias("d"), x.alias("x"),
        (5 + 2 * x + 3 * day + level / 7).alias("y"))
    model = models.fit_formula_model(df, label="y", numeric=("x",), ordinal=(), categorical=("d", "r"))
    got = dict(models.formula_terms(model).collect())
    expected = {"intercept": 5, "x": 2, "d=d1": 3, "d=d2": 6} | {f"r=r{k:04d}": k / 7 for k in range(1, 6000)}
    assert set(got) == set(expected) and max(abs(got[t] - v) for t, v in expected.items()) < 1e-6


def test_number_far_from_zero_keeps_its_slope(spark):
    seconds = F.lit(1_770_000_000.0) + F.col("id") % 97
    df = spark.range(3000).select(seconds.alias("x"), F.format_string("r%d", F.col("id") % 5).alias("r"),
                                  (7 + 2 * (seconds - 1_770_000_000) + F.col("id") % 5).alias("y"))
    model = models.fit_formula_model(df, label="y", numeric=("x",), ordinal=(), categorical=("r",))
    terms = dict(models.formula_terms(model).collect())
    assert terms["x"] == pytest.approx(2, abs=1e-6) and terms["r=r3"] == pytest.approx(3, abs=1e-6)
    error = models.score_features(model, df, "z").agg(F.max(F.abs(F.col("y") - F.col("z")))).first()[0]
    assert error < 1e-4
