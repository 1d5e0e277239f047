"""Fingerprints of documents by consistent weighted sampling.

The terms of a text are its shingles of five words, each weighted by how often it occurs. For each of the samples of a
fingerprint, every term draws gamma variates that depend on the term and the sample alone, and the term with the least
value is taken, with the level of its weight. Two texts take the same one with a probability equal to the generalised
Jaccard similarity of their weights, so the share of equal samples estimates that similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.common import map_batches, utf8

SAMPLES = 64
SHINGLE_WORDS = 5
#: Terms whose draws are worked out at once.
STEP = 512


@cache
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """A multiplier for each sample, and the Gamma(2, 1) quantiles at 2**16 evenly spaced probabilities, over 2**32."""
    multipliers = np.random.default_rng(20_001).integers(0, 1 << 63, (SAMPLES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    target = (np.arange(1 << 16) + 0.5) / (1 << 16)
    x = np.sqrt(2 * target)  # Newton's method on the logarithm of the upper tail, (1 + x) exp(-x)
    for _ in range(60):
        x = np.maximum(x + (np.log1p(x) - x - np.log1p(-target)) * (1 + x) / x, 1e-6)
    return multipliers, (x / 2.0**32).astype(np.float32)


def term_weights(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of a text and their counts; a shorter text is one shingle."""
    words = (text or b"").split()
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    return np.unique(total, return_counts=True)


def _least(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sample the least value among some terms, and what was taken there.

    The method draws r and c from Gamma(2, 1) and b uniformly, sets level = floor(ln(weight) / r + b), and compares
    a = c * exp(-r * (level + 1 - b)). The products r * (1 - b) and r * b are independent exponential variates -ln(u) and
    -ln(v), so u and v are drawn instead; for weight one the level is zero and a is simply c * u.
    """
    multipliers, gamma = _draws()
    bits = terms * multipliers
    a = gamma.take((bits >> np.uint64(48)).view(np.int64), mode="clip")
    u = bits.view(np.uint32)[:, ::2].astype(np.float32)  # times 2**32
    names = terms
    if counts[0] > 1:
        v = ((bits * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24) + np.float32(2.0**-25)
        e, f = -np.log(np.clip(u * np.float32(2.0**-32), 1e-12, 1 - 2.0**-24)), -np.log(np.minimum(v, 1 - 2.0**-24))
        level = np.floor((np.log(counts).astype(np.float32) + f) / (e + f))
        u = u * np.exp(-level * (e + f))
        names = terms + level.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
    a *= u
    least, every = a.argmin(axis=1), np.arange(SAMPLES)
    return a[every, least], names[every, least] if names.ndim > 1 else names[least]


def signature(text: bytes | None) -> np.ndarray:
    """The samples of a text, as 16-bit numbers; all zero for a text without words."""
    terms, counts = term_weights(text)
    best, taken = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
    for alike in (counts == 1, counts > 1):
        some, weight = terms[alike], counts[alike]
        for at in range(0, len(some), STEP):
            value, name = _least(some[at : at + STEP], weight[at : at + STEP])
            taken = np.where(value < best, name, taken)
            best = np.minimum(value, best)
    return ((taken * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(48)).astype(np.uint16)


def with_signatures(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with, for each new column name in ``texts``, the fingerprint of the text column named with it.

    A fingerprint is the hexadecimal text of its samples, four digits each. NULL, empty and blank texts have the one
    that is all zeros. The text columns are left out of the result.
    """
    kept = [c for c in docs.columns if c not in texts.values()]

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        made = [pa.array([signature(t).astype(">u2").tobytes().hex() for t in utf8(batch[text])]) for text in texts.values()]
        yield pa.record_batch([*(batch[c] for c in kept), *made], names=[*kept, *texts])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema), *(f"`{c}` string" for c in texts)])
    return map_batches(docs, run, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints."""
    samples = lambda x: F.regexp_extract_all(x, F.lit("[0-9a-f]{4}"), 0)
    return F.aggregate(F.zip_with(samples(a), samples(b), lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / SAMPLES


def with_next(docs: DataFrame, block_rows: int = 2000, most_blocks: int = 1 << 16) -> tuple[DataFrame, Window]:
    """``doc_id`` and ``text`` of all documents in blocks of neighbouring ids, so that each has the next one at hand.

    The next document has the next smaller id; after the smallest comes the largest. The first document of each block is
    also sent to the block before it, there with ``guest`` true. Blocks are cut at quantiles of the ids, however these are
    spread, and hold about ``block_rows`` documents, more where there would be over ``most_blocks``; missing ids come last. Returns the rows and the window that puts them in order.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = min(rows.count() // block_rows + 1, most_blocks)
    cuts = rows.approxQuantile("doc_id", [k / blocks for k in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    # The bucketizer wants at least one cut, so that few documents may be in two blocks.
    cut = Bucketizer(splits=[-math.inf, *(sorted(set(cuts)) or [0.0]), math.inf], inputCol="place", outputCol="block")
    rows = cut.transform(rows.withColumn("place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf)))).drop("place")
    order = Window.orderBy("block")
    firsts = rows.groupBy("block").agg(F.max("doc_id").alias("first")).select(
        "block", "first", F.coalesce(F.lead("block").over(order), F.min("block").over(Window.partitionBy())).alias("above"))
    place = lambda block, guest: F.struct(F.col(block).alias("block"), F.lit(guest).alias("guest"))
    # There are at most most_blocks of them.
    sent = rows.join(F.broadcast(firsts), "block").select("doc_id", "text", F.inline(F.when(
        F.col("doc_id") == F.col("first"), F.array(place("block", False), place("above", True))).otherwise(
        F.array(place("block", False)))))
    return sent, Window.partitionBy("block").orderBy("guest", F.desc("doc_id"))


def fingerprints_beside_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every row of ``docs`` (``doc_id``, ``text``), and the same text with its second half replaced by the
    start of the next document's, and compare.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. NULL texts count as empty; a lone document is its own next. Other columns are ignored.
    """
    rows, order = with_next(docs)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), half))
    both = rows.withColumn("edited", edited).select(
        "doc_id", "block", "guest", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "text", "edited")
    made = with_signatures(both, {"fingerprint": "text", "edited_fingerprint": "edited"})
    return made.withColumn("next", F.lead("fingerprint").over(order)).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
