"""Near-duplicate documents by SimHash fingerprints that are compared at the anchors of a covering code.

A 64-bit fingerprint is cut into segments of 21, 21 and 22 bits. Two fingerprints that differ in at most
``max_bits`` (four or five) bits differ in at most one bit of some segment. The words of a segment are covered by a
code with radius one: the perfect (15, 11) Hamming code on its low 15 bits, every value of its other bits.
So one fingerprint of a pair lies within one bit of its nearest anchor, and the other within two bits of
that same anchor. Each fingerprint is sent to every anchor within that distance, about 42 in all, and only
fingerprints that meet at an anchor are compared, over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.executors import ensure_importable
from delaylake.llm.common import checkpointed, map_batches, utf8
from delaylake.llm.components import connected_components

SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))
CODED_BITS = 15
#: Comparisons of one vectorized step; larger anchors are searched one component at a time.
STEP = 2_000_000


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingle hashes; zero without words."""
    words = (text or b"").lower().split()  # on bytes both touch ASCII characters only
    if not words:
        return 0
    joined, take = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    totals, digest, spans = np.zeros(64, np.int64), xxhash.xxh64_digest, len(words) - take + 1
    for at in range(0, spans, 65_536):
        some = zip(starts[at : min(at + 65_536, spans)].tolist(), ends[at + take - 1 : at + take - 1 + 65_536].tolist(), strict=False)
        hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in some]), np.uint8).reshape(-1, 8)
        totals += np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * totals > spans).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``bits`` (as a signed long) of every row of ``docs``."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bits = np.array([simhash(t, shingle_words) for t in utf8(batch["text"])], np.uint64).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "bits": pa.array(bits)})

    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, bits long")


@cache
def _codewords() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit word its nearest codeword, and the seven codewords two bits away (-1 where it is a codeword)."""
    words = np.arange(1 << CODED_BITS)
    syndrome = np.zeros_like(words)
    for bit in range(CODED_BITS):
        syndrome ^= np.where(words >> bit & 1, bit + 1, 0)
    flip = lambda at: np.where(at > 0, 1 << np.maximum(at - 1, 0), 0)
    second = np.full((len(words), 7), -1)
    for s in range(1, CODED_BITS + 1):
        pairs = [(i, i ^ s) for i in range(1, CODED_BITS + 1) if i < i ^ s]
        of = words[syndrome == s]
        for k, (i, j) in enumerate(pairs):
            second[of, k] = of ^ flip(np.array(i)) ^ flip(np.array(j))
    return words ^ flip(syndrome), second


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors near each fingerprint: their keys, the fingerprint's position, and whether the anchor is its nearest."""
    nearest, second = _codewords()
    keys, rows, homes, every = [], [], [], np.arange(len(bits))
    for k, (shift, width) in enumerate(SEGMENTS):
        segment = (bits.astype(np.uint64) >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        low, rest = segment & ((1 << CODED_BITS) - 1), segment >> CODED_BITS
        label = lambda code, rest, k=k: (k << 32) | (rest << CODED_BITS) | code
        keys.append(label(nearest[low], rest))
        rows.append(every)
        for bit in range(width - CODED_BITS):
            keys.append(label(nearest[low], rest ^ (1 << bit)))
            rows.append(every)
        far, column = np.nonzero(second[low] >= 0)
        keys.append(label(second[low[far], column], rest[far]))
        rows.append(far)
        homes += [np.ones(len(bits), bool)] + [np.zeros(len(x), bool) for x in rows[len(homes) + 1 :]]
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(homes)


def _link_group(bits: np.ndarray, ids: np.ndarray, homes: np.ndarray, most: int) -> tuple[list[int], list[int]]:
    """Edges that join the fingerprints of one anchor as their links do, one edge for each newly reached fingerprint.

    Starts from the fingerprints whose nearest anchor this is. Each one found is compared only with those not yet
    reached, so a dense group of copies is done after few comparisons.
    """
    a: list[int] = []
    b: list[int] = []
    left = np.ones(len(bits), bool)
    for start in np.flatnonzero(homes):
        if not left[start]:
            continue
        left[start] = False
        rest, queue = np.flatnonzero(left), [start]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(bits[rest] ^ bits[at]) <= most
            if near.any():
                found = rest[near]
                a += [int(ids[start])] * len(found)
                b += ids[found].tolist()
                left[found] = False
                queue += found.tolist()
                rest = rest[~near]
    return a, b


def _link_sorted(key: np.ndarray, home: np.ndarray, bits: np.ndarray, ids: np.ndarray, most: int) -> pa.RecordBatch:
    """Edges within whole anchors whose rows follow each other."""
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    ends = np.concatenate((starts[1:], [len(key)]))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.flatnonzero(home & (ends - starts > 1)[group])
    cost = (ends - starts)[group[at]]
    load = np.bincount(group[at], weights=cost, minlength=len(starts))
    linked = set(np.flatnonzero(load > STEP).tolist())
    at, cost = at[load[group[at]] <= STEP], cost[load[group[at]] <= STEP]
    for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(cost) // STEP)) + 1):
        if len(some):
            left, size = np.repeat(at[some], cost[some]), cost[some]
            right = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[group[left]]
            near = (np.bitwise_count(bits[left] ^ bits[right]) <= most) & (left != right)
            linked.update(group[left[near]].tolist())
    a: list[int] = []
    b: list[int] = []
    for g in linked:
        rows = slice(starts[g], ends[g])
        more = _link_group(bits[rows], ids[rows], home[rows], most)
        a += more[0]
        b += more[1]
    return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def linked_fingerprints(groups: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` between the ids of distinct fingerprints (columns ``bits``, ``id``) that connect exactly what
    chains of links of at most ``max_bits`` bits connect."""
    if not 0 <= max_bits <= 5:
        raise ValueError("three segments of radius one find pairs of up to five differing bits")

    def spread(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bits, ids = batch["bits"].to_numpy(), batch["id"].to_numpy()
        for at in range(0, len(bits), 20_000):
            key, row, home = anchors(bits[at : at + 20_000].view(np.uint64))
            yield pa.record_batch({"anchor": key, "home": home, "bits": bits[at + row], "id": ids[at + row]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            rows = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("anchor", "home", "bits", "id"))
            rows = (*rows[:2], rows[2].view(np.uint64), rows[3])
            if not len(rows[0]):
                continue
            if rows[0][-1] == rows[0][0] and (not held or held[-1][0][-1] == rows[0][0]):
                held.append(rows)  # one anchor goes on through the whole batch
                continue
            last = int(np.searchsorted(rows[0], rows[0][-1]))
            held.append(tuple(x[:last] for x in rows))
            yield _link_sorted(*map(np.concatenate, zip(*held, strict=True)), max_bits)
            held = [tuple(x[last:] for x in rows)]
        if held:
            yield _link_sorted(*map(np.concatenate, zip(*held, strict=True)), max_bits)

    ensure_importable(groups.sparkSession)
    near = map_batches(groups, spread, "anchor long, home boolean, bits long, id long")
    return near.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, SimHash ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are compared without ASCII case. Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links. NULL, empty and blank texts have fingerprint zero
    and are linked like any other; a text with fewer words than a shingle is one shingle. Repeated rows and ids each
    come back; other columns are ignored. An empty table gives an empty result.
    """
    prints = checkpointed(with_fingerprints(docs, shingle_words))
    groups = checkpointed(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    roots = connected_components(linked_fingerprints(groups.where("id is not null"), max_bits))
    labels = groups.join(roots, groups["id"] == roots["node"], "left").select(
        "bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
