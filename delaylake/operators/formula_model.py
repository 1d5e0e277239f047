"""The formula model: exact least squares on numbers and on text columns with any number of levels.

The column with the most levels is taken out of the equations first: within each of its levels every other term is
measured from its mean there, so only the other terms are solved together. Their estimates then give that of each level.
A model is a table of terms, and scoring joins rows with the estimates of their levels.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.operators.models import fill_missing

ROUTE_HOUR_LABEL = "avg_delay_seconds"
ROUTE_HOUR_NUMERIC = ("max_delay_seconds", "tu_events", "alerts_count")
ROUTE_HOUR_ORDINAL = ("event_hour",)
ROUTE_HOUR_CATEGORICAL = ("event_date", "route_id")

#: ``kind`` is intercept, number, ordinal or category; only a category's terms have a level.
TERMS = "kind string, column string, level string, estimate double"


def _number(kind: str, column: str) -> Column:
    value = F.col(column)
    return (F.coalesce(value.try_cast("int"), F.lit(0)) if kind == "ordinal" else value).cast("double")


def _products(vectors: DataFrame) -> np.ndarray:
    """The sum over all rows of each product of two elements of their vector."""
    return RowMatrix(MLUtils.convertVectorColumnsFromML(vectors)).computeGramianMatrix().toArray()


def solve_terms(within: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Estimates of all terms but the last, which is the label. A term that never varies within a level gets zero."""
    size = np.diag(within)[:-1]
    varies = np.flatnonzero(size > 1e-12 * np.diag(total)[:-1])
    scale, found = np.sqrt(size[varies]), np.zeros(len(size))
    if len(varies):
        left = within[np.ix_(varies, varies)] / np.outer(scale, scale)
        found[varies] = np.linalg.lstsq(left, within[varies, -1] / scale, rcond=1e-12)[0] / scale
    return found


def fit_formula_model(
    df: DataFrame,
    label: str = ROUTE_HOUR_LABEL,
    numeric: tuple[str, ...] = ROUTE_HOUR_NUMERIC,
    ordinal: tuple[str, ...] = ROUTE_HOUR_ORDINAL,
    categorical: tuple[str, ...] = ROUTE_HOUR_CATEGORICAL,
) -> DataFrame:
    """Least squares of ``label`` on the other columns, as a table of terms.

    Input is zero-filled first. ``ordinal`` text columns enter by their integer value ("08" is 8). Each categorical
    column has one term per level except its alphabetically first, which is the baseline. The column with the most
    levels may have any number; the driver holds the square of the number of all other terms.
    """
    numbers = [*(("number", c) for c in numeric), *(("ordinal", c) for c in ordinal)]
    rows = fill_missing(df).select(
        *[_number(kind, c).alias(f"number {k}") for k, (kind, c) in enumerate(numbers)],
        *categorical, F.lit("").alias("no category"), F.col(label).cast("double").alias("label"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(rows, numbers, list(categorical))
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, numbers: list[tuple[str, str]], categorical: list[str]) -> DataFrame:
    inputs, names = [f"number {k}" for k in range(len(numbers))], [(*x, None) for x in numbers]
    facts = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in [*categorical, "no category"]], *[F.avg(c).alias(c) for c in inputs]).first()
    levels = {c: facts[c] for c in [*categorical, "no category"]}
    largest = max(levels, key=levels.get)
    others = [c for c in categorical if c != largest and levels[c] > 1]
    # Numbers are measured from their means, so that the products of a column far from zero keep its variation.
    centres = [facts[c] or 0.0 for c in inputs]
    rows = rows.withColumns({c: F.col(c) - F.lit(x) for c, x in zip(inputs, centres, strict=True)})
    if others:
        # In descending order the alphabetically first level is last, which the encoder leaves out.
        indexer = StringIndexer(inputCols=others, outputCols=[f"{c} index" for c in others], stringOrderType="alphabetDesc")
        encoder = OneHotEncoder(inputCols=[f"{c} index" for c in others], outputCols=[f"{c} terms" for c in others])
        encoded = Pipeline(stages=[indexer, encoder]).fit(rows)
        rows = encoded.transform(rows)
        inputs += [f"{c} terms" for c in others]
        names += [("category", c, x) for c, found in zip(others, encoded.stages[0].labelsArray, strict=True) for x in found[:-1]]
    rows = VectorAssembler(inputCols=[*inputs, "label"], outputCol="terms").transform(rows).select(F.col(largest).alias("level"), "terms")
    means = rows.groupBy("level").agg(Summarizer.metrics("mean", "count").summary(F.col("terms")).alias("found")).select(
        "level", vector_to_array("found.mean").alias("mean"), F.sqrt("found.count").alias("weight"))
    weighted = means.select(array_to_vector(F.transform("mean", lambda x: x * F.col("weight"))).alias("terms"))
    total = _products(rows.select("terms"))
    estimates = solve_terms(total - _products(weighted), total).tolist()
    rest = F.zip_with("mean", F.array(*[F.lit(-x) for x in estimates], F.lit(1.0)), lambda x, y: x * y)
    effects = means.select("level", F.aggregate(rest, F.lit(0.0), lambda x, y: x + y).alias("effect"))
    base = effects.agg(F.min(F.struct("level", "effect")).alias("base")).first()["base"]
    moved = sum(x * centre for x, centre in zip(estimates, centres))  # the intercept belongs to numbers measured from zero
    solved = [("intercept", None, None, base["effect"] - moved), *((*name, x) for name, x in zip(names, estimates, strict=True))]
    return rows.sparkSession.createDataFrame(solved, TERMS).union(effects.where(F.col("level") != base["level"]).select(
        F.lit("category"), F.lit(largest), "level", F.col("effect") - base["effect"]))


def formula_terms(model: DataFrame) -> DataFrame:
    """``term`` and ``estimate``: intercept, number and ordinal columns, and ``column=LEVEL`` for categories."""
    name = F.when(F.col("kind") == "category", F.concat("column", F.lit("="), "level")).otherwise(F.coalesce("column", "kind"))
    return model.select(name.alias("term"), "estimate")


def score_features(model: DataFrame, df: DataFrame, output: str = "predicted_avg_delay") -> DataFrame:
    """Zero-filled input rows plus the model's value; the label takes no part.

    A level that the model doesn't know is scored as the baseline.
    """
    scored = fill_missing(df)
    columns, value = scored.columns, F.lit(0.0)
    for term in model.where("kind <> 'category'").collect():
        value += term["estimate"] * (F.lit(1.0) if term["kind"] == "intercept" else _number(term["kind"], term["column"]))
    for row in model.where("kind = 'category'").select("column").distinct().orderBy("column").collect():
        name = row["column"]
        levels = model.where((F.col("kind") == "category") & (F.col("column") == name)).select(
            F.col("level").alias(f"{name} level"), F.col("estimate").alias(f"{name} estimate"))
        scored = scored.join(levels, F.col(name) == F.col(f"{name} level"), "left")
        value += F.coalesce(F.col(f"{name} estimate"), F.lit(0.0))
    return scored.select(*columns, value.alias(output))


def save_formula_model(model: DataFrame, path: str) -> None:
    """Write the terms as Parquet, replacing any earlier model."""
    model.write.mode("overwrite").parquet(path)


def load_formula_model(spark: SparkSession, path: str) -> DataFrame:
    """The terms of a saved model; raises if there is none."""
    return spark.read.schema(TERMS).parquet(path)
