"""Exported route-hour feature CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delaylake.sinks.files import EXACT_TEXT
from delaylake.sources.tables import WAREHOUSE_FEATURE_SCHEMA

# Field texts that stand for a missing value besides an empty field.
MISSING_TEXTS = ("NA",)
# Stands for an empty field while reading, so that quoted empty text can be told from it; no text has this character.
NO_FIELD = "\0"


def read_features_csv(
    spark: SparkSession, path: str, schema: str = WAREHOUSE_FEATURE_SCHEMA, complete: bool = False
) -> DataFrame:
    """Read a feature CSV with a header into typed rows.

    Fields are read as text and typed afterwards, so text such as hour ``08``
    or route ``None`` stays as written and nothing is inferred. An empty field
    or the text ``NA`` is missing; a number that does not parse is missing too.
    ``complete`` is for files without missing values, such as scored rows: there
    ``NA`` and quoted empty text are texts like any other.
    """
    target = StructType.fromDDL(schema)
    text_schema = ", ".join(f"`{f.name}` string" for f in target.fields)
    raw = spark.read.options(header=True, nullValue=NO_FIELD if complete else "", multiLine=True, **EXACT_TEXT).schema(text_schema).csv(path)
    cols = []
    for f in target.fields:
        c = F.col(f.name)
        present = c if complete else F.when(~c.isin(*MISSING_TEXTS), c)
        cols.append((present if f.dataType.simpleString() == "string" else present.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)
