"""Exact duplicates by merging runs of digests up a tree, and handing the answers back down.

Documents are dealt into many runs. Each run is sorted by a 64-bit digest of the normalised text and keeps one entry for
each distinct text: how many documents have it and which of them stays. In every round, groups of neighbouring runs are
merged into one, until a single run is left. Equal digests alone never make two texts equal: entries merge only if
their lengths and SHA-256 values agree as well. On the way back every entry learns the survivor from the entry it
was merged into. No step sees more of a text's copies than one run holds, so a text that a third of all documents share
is spread over all tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.common import checkpointed

#: What two texts must have in common to be equal.
IDENTITY = ["digest", "n_bytes", "sha256"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _merged(entries: DataFrame) -> DataFrame:
    """One entry for each text of a run: the least ``best`` of its entries and their documents in all."""
    return entries.groupBy("run", *IDENTITY).agg(F.min("best").alias("best"), F.sum("n").alias("n"))


def _answered(entries: DataFrame, merged: DataFrame, merge: int) -> DataFrame:
    """``entries`` with ``best`` and ``n`` of the entry that each was merged into."""
    return entries.drop("best", "n").withColumn("into", F.expr(f"run div {merge}")).join(
        merged.withColumnRenamed("run", "into"), ["into", *IDENTITY]).drop("into")


def find_exact_duplicates(docs: DataFrame, keep: str = "largest", merge: int = 32, rounds: int = 2) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the row that stays of all with an equal text.

    Texts are equal if they are identical after lower-casing A-Z; NULL counts as empty. Of equal texts the row with the
    ``largest`` or ``smallest`` id stays; rows without an id stay only where no other row has the text, and of rows that
    share the id as well exactly one stays. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Other columns are ignored, and an empty table gives an empty result. ``merge`` runs become one in each of ``rounds``.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    order = lambda i: F.bitwise_not(i) if keep == "largest" else i
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    rows = checkpointed(text.select(
        "doc_id", F.xxhash64("text").alias("digest"), F.octet_length("text").alias("n_bytes"),
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("sha256"), F.monotonically_increasing_id().alias("row")))
    rows = rows.withColumn("run", F.pmod("row", F.lit(merge**rounds)))
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), order(F.col("doc_id")).alias("id"), "row")
    levels = [_merged(rows.select("run", *IDENTITY, best.alias("best"), F.lit(1).cast("long").alias("n")))]
    for _ in range(rounds):
        levels.append(_merged(levels[-1].withColumn("run", F.expr(f"run div {merge}"))))
    answers = levels.pop()
    while levels:
        answers = _answered(levels.pop(), answers, merge)
    return rows.join(answers, ["run", *IDENTITY]).select(
        "doc_id", order(F.col("best.id")).alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))
