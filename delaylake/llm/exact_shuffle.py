"""Dealing documents into shards as one uniform shuffle would, with exact shard sizes.

Documents are first grouped into source blocks. A communication matrix then says how many documents each block sends to
each shard: its rows sum to the block sizes, its columns to the shard sizes, and it is drawn from the multivariate
hypergeometric distribution, as if all documents had been shuffled together. Every block permutes its documents and
cuts them by its row of the matrix; every shard permutes what it gets. No task needs to see a whole shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.common import checkpointed

#: Independent parts of a shard when its documents are numbered.
PARTS = 64


def hypergeometric(good: int, bad: int, taken: int, uniform: float) -> int:
    """How many of ``taken`` documents, drawn from ``good`` and ``bad`` ones, are good: the quantile at ``uniform``.

    Probabilities follow from their ratios, outwards from a point near the mode. They are worked out over 12 standard
    deviations to each side, beyond which all of them together are too small for a double to show.
    """
    total = good + bad
    least, most = max(0, taken - bad), min(taken, good)
    mode = (taken + 1) * (good + 1) // (total + 2)
    reach = 30 + int(12 * (taken * (good / total) * (bad / total) * ((total - taken) / max(1, total - 1))) ** 0.5)
    counts = np.arange(max(least, mode - reach), min(most, mode + reach) + 1, dtype=np.float64)
    k = counts[1:]
    steps = np.log(good - k + 1) + np.log(taken - k + 1) - np.log(k) - np.log(bad - taken + k)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[min(len(counts) - 1, np.searchsorted(below, uniform * below[-1], side="right"))])


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many documents each block sends to each shard; shard sizes differ by one at most. Any total will do."""
    total = sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    draw = np.random.default_rng(seed)
    rows = []
    for size in blocks:
        row, rest, left = [], sum(room), size
        for free, uniform in zip(room, draw.random(shards), strict=True):
            rest -= free
            row.append(hypergeometric(free, rest, left, uniform) if left and free else 0)
            left -= row[-1]
        room = [free - sent for free, sent in zip(room, row, strict=True)]
        rows.append(row)
    return rows


def _table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table made inside the JVM."""
    return df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _dealt(*columns: Column | str, seed: int, step: int) -> Column:
    """A fixed pseudo-random number for each row and step."""
    return F.xxhash64(F.lit(seed), F.lit(step), *columns)


def shuffle_into_shards(docs: DataFrame, shards: int = 24, seed: int = 7, blocks: int = 1024) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``shard`` (from 0) and ``slot`` there (gapless from 0).

    Also returns ``size`` (UTF-8 bytes of the text, plus 8) and ``text_crc32``; a NULL text counts as empty. Shards hold
    equally many rows, or differ by one. The result depends on ids, texts and ``seed`` only, so reruns agree; rows that
    repeat both are interchangeable. Other columns are ignored. The matrix has ``blocks`` rows at any input size.
    """
    text = F.coalesce("text", F.lit(""))
    rows = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(8).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")).withColumn(
        "block", F.pmod(_dealt("doc_id", "text_crc32", seed=seed, step=0), F.lit(blocks)).cast("int")))
    sizes = {r["block"]: r["n"] for r in rows.groupBy("block").agg(F.count("*").alias("n")).collect()}
    ids = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in ids], shards, seed)
    cuts = [{"block": b, "upto": np.cumsum(row).tolist()} for b, row in zip(ids, matrix, strict=True)]
    order = ("random", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("random", _dealt("doc_id", "text_crc32", seed=seed, step=1)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("block").orderBy(*order)))
    sent = ranked.join(F.broadcast(_table(rows, cuts, "block: int, upto: array<bigint>")), "block").withColumn(
        "shard", F.size(F.filter("upto", lambda end: end < F.col("rank"))))
    # The high bits of a second random number split a shard into parts that follow each other in its order.
    again = _dealt("doc_id", "text_crc32", seed=seed, step=2)
    sent = sent.select("doc_id", "size", "text_crc32", "shard", again.alias("random")).withColumn(
        "part", F.floor(F.col("random") / F.lit(2.0**64 / PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(*order))
    return sent.withColumn("within", within).join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
