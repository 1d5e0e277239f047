"""Data-quality rules and inspection helpers.

A suite is evaluated in a single aggregate pass over the data, whatever the
number of rules; the report is a small table with one row per rule. Rows are
never removed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "rule string, column string, success boolean, element_count bigint, null_count bigint, "
    "unexpected_count bigint, suite_success boolean"
)
SCHEMA_ROWS_SCHEMA = "position int, column_name string, data_type string, nullable boolean"


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str
    low: float | None = None
    high: float | None = None


def expect_column(name: str) -> Rule:
    """The column must exist."""
    return Rule("column_exists", name)


def expect_between(column: str, low: float, high: float) -> Rule:
    """Non-null values must lie in ``[low, high]``; one outlier fails the rule, NULLs never do."""
    return Rule("between", column, low, high)


def _between_aggs(i: int, rule: Rule) -> list:
    c = F.col(rule.column)
    return [
        F.count(F.lit(1)).alias(f"e{i}"),
        F.count_if(c.isNull()).alias(f"n{i}"),
        F.count_if((c < F.lit(rule.low)) | (c > F.lit(rule.high))).alias(f"u{i}"),
    ]


def validate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Run a rule suite and return its report, one row per rule.

    Every range rule is computed in one ``agg`` over ``df``; the one-row result
    is the only thing brought to the driver. ``suite_success`` is true only if
    every rule succeeds and is repeated on each row.
    """
    present = set(df.columns)
    measured = [(i, r) for i, r in enumerate(rules) if r.rule == "between" and r.column in present]
    stats = {}
    if measured:
        row = df.agg(*[a for i, r in measured for a in _between_aggs(i, r)]).first()
        stats = row.asDict()
    rows = []
    for i, r in enumerate(rules):
        if r.rule == "column_exists":
            rows.append([r.rule, r.column, r.column in present, None, None, None])
        elif r.rule == "between":
            if r.column not in present:
                rows.append([r.rule, r.column, False, None, None, None])
            else:
                e, n, u = stats[f"e{i}"], stats[f"n{i}"], stats[f"u{i}"]
                rows.append([r.rule, r.column, u == 0, e, n, u])
        else:
            raise ValueError(f"unknown rule {r.rule!r}")
    suite = all(r[2] for r in rows)
    for r in rows:
        r.append(suite)
        log.info("quality rule %s on %s: success=%s counts=%s", r[0], r[1], r[2], r[3:6])
    log.info("quality suite success=%s", suite)
    return df.sparkSession.createDataFrame([tuple(r) for r in rows], REPORT_SCHEMA)


def unexpected_rows(df: DataFrame, rule: Rule) -> DataFrame:
    """The rows a range rule counts as unexpected: non-NULL values outside ``[low, high]``."""
    if rule.rule != "between":
        raise ValueError("only range rules select rows")
    c = F.col(rule.column)
    return df.where((c < F.lit(rule.low)) | (c > F.lit(rule.high)))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in no set order."""
    return df.limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names, lower-case type names and nullability as rows, positions from 1."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_ROWS_SCHEMA)
