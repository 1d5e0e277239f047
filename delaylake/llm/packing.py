"""Packing tokenized documents into as few fixed-length training sequences as possible.

Sequences are planned from the number of pieces of each length, of which there are at most as many as a sequence has
tokens. Every length, longest first, takes exact complements: one, two or three shorter pieces whose lengths sum to what
is missing, as long as all of them are available. What finds no complement is packed best-fit. Pieces then take their
places by their rank among the pieces of their length.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm import tokens
from delaylake.llm.common import checkpointed, map_batches

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Ranks within a length are counted in so many independent parts, so that a frequent length is not one task's work.
PARTS = 256


class Encoder:
    """Token ids of texts as the library gives them, as little-endian 32-bit numbers."""

    def __init__(self, definition: str):
        self.tokenizer = tokens.load(definition)
        merge = tokens.merged(self.tokenizer)
        self.splits = tokens.splits_alike(self.tokenizer, tokens.SPLIT_BYTES.findall(tokens.PROBE))
        self.ids = tokens.Remembered(lambda token: self._packed(merge(token)))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.splits or tokens.UNCERTAIN.search(text):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.ids.__getitem__, tokens.SPLIT_BYTES.findall(text)))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token pieces of every document: its ids and ``end_id``, cut only if longer than ``capacity``.

    All pieces of a cut document are full but the first, which may be shorter.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = tokens.once(("encode", name), lambda: Encoder(shared.value))
        rows: list[tuple] = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = encode(text) + end_id.to_bytes(4, "little")
            total = len(ids) // 4
            cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                              names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, PIECE)


def _complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``; of several the one with the longest piece."""
    if left[gap]:
        return (gap,)
    half = np.arange(gap - 1, (gap - 1) // 2, -1)
    fits = (left[half] > 0) & (left[gap - half] > (half == gap - half))
    if fits.any():
        a = int(half[fits.argmax()])
        return a, gap - a
    for a in (np.flatnonzero(left[1 : gap - 1])[::-1] + 1).tolist():
        if 3 * a < gap:
            break
        rest = gap - a
        b = np.arange(min(a, rest - 1), (rest - 1) // 2, -1)
        c = rest - b
        fits = (left[b] > (b == a)) & (left[c] > (c == a).astype(int) + (c == b))
        if fits.any():
            b = int(b[fits.argmax()])
            return a, b, rest - b
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many such sequences), using every counted piece exactly once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))]
    rest: list[tuple[int, int]] = []
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            found = _complement(capacity - length, left)
            left[length] += 1
            if not found:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            need = Counter((length, *found))
            times = min(int(left[x]) // n for x, n in need.items())
            for x, n in need.items():
                left[x] -= n * times
            plan.append(((length, *found), times))
    gaps: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, n in rest:  # longest first
        while n:
            room = min((g for g in gaps if g >= length), default=None)
            if room is None:
                fit = min(capacity // length, n)
                lengths, times, used = (), n // fit, fit
                gap = capacity
            else:
                lengths, times = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room]
                used, gap = 1, room
                if times > n:
                    gaps.setdefault(room, []).append((lengths, times - n))
                    times = n
            gaps.setdefault(gap - used * length, []).append((lengths + (length,) * used, times))
            n -= used * times
    return [(lengths, times) for lengths, times in plan + [x for some in gaps.values() for x in some] if times]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in the plan: length, the ranks it takes of that length, its first sequence and its offset."""
    taken: Counter[int] = Counter()
    places, first = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + times, first, offset))
            taken[length] += times
            offset += length
        first += times
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; the pieces of a sequence follow each other from 0.

    Needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``). Only the number of pieces of each length reaches the
    driver. Ties are broken by ``doc_id``, so reruns agree. An empty table gives an empty result.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).alias("part")
    pieces = checkpointed(pieces.select("*", part))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    spark = pieces.sparkSession
    places = spark.createDataFrame(_places(plan_sequences(counts, capacity)),
                                   "place_length long, from_rank long, to_rank long, first_sequence long, offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(starts, ["length", "part"]).withColumn(
        "rank", F.col("before") + F.col("within"))
    here = (F.col("length") == F.col("place_length")) & (F.col("rank") >= F.col("from_rank")) & (
        F.col("rank") < F.col("to_rank"))
    # At most a few places for each length up to the capacity, however many pieces there are.
    return ranked.join(F.broadcast(places), here).select(
        *[c for c in pieces.columns if c != "part"],
        (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize, cut and pack every row of ``docs`` (``doc_id``, ``text``); one row for each piece.

    NULL and empty texts are the single ``end_id``. Repeated rows are packed each; other columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer_file, capacity, end_id), capacity)
