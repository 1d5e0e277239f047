"""Removing passages that a document shares with an earlier one, by aligning the two line by line.

A line is often too common to say anything. So each line is hashed together with its neighbours, up to a minimum number
of words; such a rare hash names a passage. A line of some length that few documents hold is a passage by itself, which
finds overlaps with an edit every few lines. The first document that holds a hash is the partner of every later one. Each
pair is aligned by patience diff over all its lines, and what is aligned leaves the later document. The shared
passages themselves leave it even where they moved and so cross the alignment. Hence a passage keeps its first copy, and
a group of any number of copies makes one pair for each copy.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylake.llm.common import checkpointed, map_batches, utf8

HASHED = "doc_id long, passages array<struct<key long, first int, last int, short boolean>>, hashes array<long>, numbers array<int>"
#: A single line of this many words is a passage too, if few documents hold it.
LINE_WORDS = 8


def hashed_lines(text: bytes | None) -> list[tuple[int, int, bytes]]:
    """Number, count of words and hash of every line that has a word; white space between words doesn't matter."""
    lines = ((at, line.split()) for at, line in enumerate((text or b"").split(b"\n")))
    return [(at, len(words), xxhash.xxh64_digest(b" ".join(words))) for at, words in lines if words]


def passages(lines: list[tuple[int, int, bytes]], min_words: int) -> list[dict[str, int | bool]]:
    """The shortest runs of lines with ``min_words`` words from each line on and up to each line, and lines of at least
    ``LINE_WORDS`` words, in order.

    Any longer run is made of such ones, whatever the lengths of its lines. Each has the hash ``key`` of its words and
    its ``first`` and ``last`` line number; it is ``short`` if it has fewer than ``min_words`` words.
    """
    upto = [0, *accumulate(words for _, words, _ in lines)]
    runs = {(a, bisect_left(upto, upto[a] + min_words)) for a in range(len(lines)) if upto[-1] - upto[a] >= min_words}
    runs |= {(bisect_right(upto, upto[b] - min_words) - 1, b) for b in range(1, len(upto)) if upto[b] >= min_words}
    runs |= {(a, a + 1) for a, (_, words, _) in enumerate(lines) if words >= LINE_WORDS}
    return [{"key": xxhash.xxh64_intdigest(b"".join([x[2] for x in lines[a:b]])) - (1 << 63), "first": lines[a][0],
             "last": lines[b - 1][0], "short": upto[b] - upto[a] < min_words} for a, b in sorted(runs)]


def patience_matches(places: list[int]) -> list[int]:
    """Positions in ``places`` of a longest increasing run, found by dealing them onto piles.

    ``places`` says where the elements of one side stand on the other, so the run is what both have in the same order.
    """
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for k, place in enumerate(places):
        pile = bisect_left(tops, place)
        back.append(piles[pile - 1] if pile else -1)
        if pile == len(tops):
            tops.append(place)
            piles.append(k)
        else:
            tops[pile], piles[pile] = place, k
    found, k = [], piles[-1] if piles else -1
    while k >= 0:
        found.append(k)
        k = back[k]
    return found[::-1]


def joined_ranges(shared: list[dict[str, int]]) -> list[dict[str, int]]:
    """Line ranges of the passages in ``shared``, joined where they touch."""
    ranges: list[dict[str, int]] = []
    for x in sorted(shared, key=lambda x: (x["first"], x["last"])):
        if ranges and x["first"] <= ranges[-1]["last"] + 1:
            ranges[-1]["last"] = max(ranges[-1]["last"], x["last"])
        else:
            ranges.append({"first": x["first"], "last": x["last"]})
    return ranges


def common_lines(later: Sequence[Hashable], earlier: Sequence[Hashable]) -> list[int]:
    """Positions in ``later`` of lines that ``earlier`` has in the same order, by patience diff.

    Lines that both have once are aligned first, and then what lies between them. Where every shared line is repeated,
    the first one is taken for the first, the second for the second. No shared line is left between two aligned ones.
    """
    both = set(later) & set(earlier)
    a, b = ([k for k, x in enumerate(side) if x in both] for side in (later, earlier))
    found, spans = [], [(0, len(a), 0, len(b))]
    while spans:
        a0, a1, b0, b1 = spans.pop()
        while a0 < a1 and b0 < b1 and later[a[a0]] == earlier[b[b0]]:
            found.append(a[a0])
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and later[a[a1 - 1]] == earlier[b[b1 - 1]]:
            a1, b1 = a1 - 1, b1 - 1
            found.append(a[a1])
        places = defaultdict(list)
        for k in range(b0, b1):
            places[earlier[b[k]]].append(k)
        times, turn, pairs = Counter(later[k] for k in a[a0:a1]), Counter(), []
        for k in range(a0, a1):
            line = later[a[k]]
            if turn[line] < len(places.get(line, ())):
                pairs.append((k, places[line][turn[line]], times[line] == len(places[line]) == 1))
            turn[line] += 1
        pairs = [x for x in pairs if x[2]] or pairs
        if pairs:
            aligned = [pairs[k][:2] for k in patience_matches([x[1] for x in pairs])]
            found += [a[k] for k, _ in aligned]
            starts, ends = [(a0, b0), *((k + 1, place + 1) for k, place in aligned)], [*aligned, (a1, b1)]
            spans += [(s[0], e[0], s[1], e[1]) for s, e in zip(starts, ends, strict=True) if s[0] < e[0] and s[1] < e[1]]
    return sorted(found)


def common_ranges(shared: list[dict[str, list]]) -> list[dict[str, int]]:
    """Line ranges of the later document that are aligned with the earlier one, with the empty lines inside them.

    ``shared`` has for each line of both its ``lines`` in the later one (``turn`` among lines with words, and ``number``)
    and its ``places`` in the earlier one.
    """
    later = sorted((x["turn"], x["number"], k) for k, line in enumerate(shared) for x in line["lines"])
    earlier = sorted((place, k) for k, line in enumerate(shared) for place in line["places"])
    ranges: list[dict[str, int]] = []
    before = None
    for at in common_lines([x[2] for x in later], [x[1] for x in earlier]):
        turn, number, _ = later[at]
        if before is not None and turn == before + 1:
            ranges[-1]["last"] = number
        else:
            ranges.append({"first": number, "last": number})
        before = turn
    return ranges


def shared_lines(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """``pairs`` (``doc_id``, ``partner``) with the lines that both have, as ``common_ranges`` takes them.

    Documents meet line by line, so a long one that is the partner of many is never sent to each of them.
    """
    lines = held.select("doc_id", F.posexplode(F.arrays_zip("hashes", "numbers")).alias("turn", "line")).select(
        "doc_id", F.col("line.hashes").alias("hash"), "turn", F.col("line.numbers").alias("number"))
    later = pairs.join(lines, "doc_id").groupBy("doc_id", "partner", "hash").agg(F.collect_set(F.struct("turn", "number")).alias("lines"))
    earlier = pairs.select("partner").distinct().join(lines.withColumnRenamed("doc_id", "partner"), "partner").groupBy(
        "partner", "hash").agg(F.collect_set("turn").alias("places"))
    return later.join(earlier, ["partner", "hash"]).groupBy("doc_id", "partner").agg(
        F.collect_list(F.struct("lines", "places")).alias("shared"))


def shared_passages(docs: DataFrame, min_words: int, most_holders: int) -> DataFrame:
    """``doc_id``, its ``partners`` (earlier documents) and the line ``ranges`` it shares with them.

    Passages that the earlier document was first to hold make a pair. They leave in any order;
    other lines leave where the pair has them in the same order.
    """
    range_type = pa.struct([("first", pa.int32()), ("last", pa.int32())])

    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("key", pa.int64()), *range_type, ("short", pa.bool_())]))
        lines = [hashed_lines(t) for t in utf8(batch["text"])]
        yield pa.record_batch({
            "doc_id": batch["doc_id"], "passages": pa.array([passages(x, min_words) for x in lines], kind),
            "hashes": pa.array([[int.from_bytes(h, "big", signed=True) for _, _, h in x] for x in lines], pa.list_(pa.int64())),
            "numbers": pa.array([[at for at, _, _ in x] for x in lines], pa.list_(pa.int32()))})

    def aligned(function: Callable[[list], list]) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
        def align(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ranges = pa.array([function(x) for x in batch["shared"].to_pylist()], pa.list_(range_type))
            yield pa.record_batch({"doc_id": batch["doc_id"], "partner": batch["partner"], "ranges": ranges})

        return align

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    held = checkpointed(map_batches(rows, hashed, HASHED))
    found = held.select("doc_id", F.inline("passages"))
    earliest = found.select("key", "short", "doc_id").distinct().groupBy("key", "short").agg(
        F.min("doc_id").alias("partner"), F.count("*").alias("holders")).where(
        (F.col("holders") > 1) & (~F.col("short") | (F.col("holders") <= most_holders))).select("key", "partner")
    pairs = checkpointed(found.join(earliest, "key").where("doc_id > partner").groupBy("doc_id", "partner").agg(
        F.collect_list(F.struct("first", "last")).alias("shared")))
    result = "doc_id long, partner long, ranges array<struct<first int, last int>>"
    ranges = map_batches(pairs, aligned(joined_ranges), result).union(
        map_batches(shared_lines(pairs.select("doc_id", "partner"), held), aligned(common_ranges), result))
    return ranges.groupBy("doc_id").agg(F.sort_array(F.collect_set("partner")).alias("partners"),
                                        F.array_distinct(F.flatten(F.collect_list("ranges"))).alias("ranges"))


def remove_shared_passages(docs: DataFrame, min_words: int = 25, most_holders: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, any other columns) without the passages that stand in an earlier document.

    Documents are ordered by ``doc_id``, which names a text; rows that repeat one are treated alike. A passage is a run
    of whole lines with at least ``min_words`` words, however many documents hold it. A single shorter line of
    ``LINE_WORDS`` words or more counts as rare, and so makes a pair, if at most ``most_holders`` documents hold it; more common
    ones pair documents only as part of a longer passage. With the passages go all other lines that the two documents
    have in the same order. Every row comes back with its columns, ``removed_lines`` and the
    ``partners`` it shared passages with (an input column of such a name is replaced). A text that is all copy becomes
    empty. NULL and empty texts, and rows without an id, come back unchanged.
    """
    shared = shared_passages(docs, min_words, most_holders).select(F.col("doc_id").alias("_shared_id"), "partners", "ranges")
    kept = [c for c in docs.columns if c not in ("partners", "ranges", "removed_lines")]
    docs = docs.select(*kept)
    joined = docs.join(shared, docs["doc_id"] == shared["_shared_id"], "left")
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda _, at: ~F.exists("ranges", lambda r: (at >= r["first"]) & (at <= r["last"])))
    text = F.when(F.col("ranges").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col("ranges").isNull(), 0).otherwise(F.size(lines) - F.size(left))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in kept],
                         removed.alias("removed_lines"), F.coalesce("partners", F.array().cast("array<long>")).alias("partners"))
