"""Hard negatives for contrastive training, found with packed R-trees.

For an anchor, its positives are the items of its own label with the highest inner products. A hard negative of a
positive has another label and scores almost as high, but no higher. Items are dealt by their first component into
blocks, and each block is packed as an R-tree by sort-tile-recursion: sorted by one component, cut into slabs, each slab
sorted by the next, until a leaf's worth is left. A box's bounds give an interval for the inner product with any anchor.
A best-first queue opens the box with the highest bound first, and only for those anchors that it can still serve: boxes
outside an anchor's score window or strictly below the worst score it already holds are left closed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.common import checkpointed, map_batches

#: Items of a block, anchors of a chunk, items of a leaf, and boxes of a node.
BLOCK, CHUNK, LEAF, FAN = 8192, 1024, 64, 8
NO_ID = np.iinfo(np.int64).max
PACKED = "ids binary, labels binary, vectors binary, width int"


def tile_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The order in which every ``leaf`` rows in turn form a leaf; the widest-spread components are cut first."""
    if not vectors.size:
        return np.arange(len(vectors))
    components = np.argsort(-vectors.std(axis=0), kind="stable")

    def tile(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1:
            return [rows]
        left = len(components) - depth % len(components)
        slab = -(-leaves // max(2, round(leaves ** (1 / left)))) * leaf
        rows = rows[np.argsort(vectors[rows, components[depth % len(components)]], kind="stable")]
        return [part for at in range(0, len(rows), slab) for part in tile(rows[at:at + slab], depth + 1)]

    return np.concatenate(tile(np.arange(len(vectors)), 0))


class PackedTree:
    """An R-tree over rows in tile order; level 0 holds the boxes of the leaves."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors, self.leaf = vectors, leaf
        starts = np.arange(0, len(vectors), leaf)
        self.levels = [(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))]
        while len(self.levels[-1][0]) > FAN:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, queries: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the first ``k`` rows for each query, higher scores first, ties by smaller id.

        Only rows that ``allowed(query, row)`` admits and whose score lies from ``low`` to ``high`` count. Missing places
        hold minus infinity.
        """
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        found = np.full((len(queries), k), NO_ID)
        queue, turn = [], count()

        def enter(level: int, first: int, last: int, who: np.ndarray) -> None:
            least, most = (side[first:last].T for side in self.levels[level])
            upper, lower = above[who] @ most + below[who] @ least, above[who] @ least + below[who] @ most
            open_ = (upper >= np.maximum(low[who], scores[who, -1])[:, None]) & (lower <= high[who, None])
            for at in np.flatnonzero(open_.any(axis=0)):
                own = open_[:, at]
                heapq.heappush(queue, (-upper[own, at].max(), next(turn), level, first + at, who[own], upper[own, at]))

        enter(len(self.levels) - 1, 0, len(self.levels[-1][0]), np.arange(len(queries)))
        while queue:
            _, _, level, node, who, upper = heapq.heappop(queue)
            who = who[upper >= scores[who, -1]]
            if not len(who):
                continue
            if level:
                enter(level - 1, node * FAN, min((node + 1) * FAN, len(self.levels[level - 1][0])), who)
                continue
            rows = slice(node * self.leaf, (node + 1) * self.leaf)
            score = queries[who] @ self.vectors[rows].T
            use = (score >= np.maximum(low[who], scores[who, -1])[:, None]) & (score <= high[who, None]) & allowed(who, rows)
            hit = use.any(axis=1)
            who, score = who[hit], np.where(use, score, -np.inf)[hit]
            score = np.hstack([scores[who], score])
            names = np.hstack([found[who], np.broadcast_to(ids[rows], (len(who), len(ids[rows])))])
            best = np.lexsort((names, -score), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(score, best, 1), np.take_along_axis(names, best, 1)
        return scores, found


def _pack(most: int):
    """Rows of ``vec_id``, ``label``, ``vector`` into rows of at most ``most`` items each, in tile order."""

    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, most):
            part = batch.slice(at, most)
            lists = part["vector"].to_pylist()
            width = max(map(len, lists))
            vectors = np.zeros((len(lists), width))
            for row, values in zip(vectors, lists, strict=True):
                row[:len(values)] = values
            order = tile_order(vectors)
            column = lambda name: part[name].to_numpy(zero_copy_only=False).astype(np.int64)[order].tobytes()
            yield pa.RecordBatch.from_pylist([{
                "ids": column("vec_id"), "labels": column("label"), "vectors": vectors[order].tobytes(), "width": width}],
                pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32())]))

    return pack


def _unpack(row: dict, width: int, side: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a packed row; missing components are zero."""
    ids, labels = (np.frombuffer(row[side + name], np.int64) for name in ("ids", "labels"))
    vectors = np.frombuffer(row[side + "vectors"]).reshape(len(ids), row[side + "width"])
    return ids, labels, np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def _searched(k: int, share: int | None):
    """Search each row's chunk of anchors in its block: for positives, or with ``share`` for negatives of ``positives``."""

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            width = max(row["width"], row["a_width"])
            ids, labels, vectors = _unpack(row, width)
            own, own_labels, queries = _unpack(row, width, "a_")
            if share is None:
                place, positive = np.arange(len(own)), np.full(len(own), -1)
                low, high = np.full(len(own), -np.inf), np.full(len(own), np.inf)
            else:
                place, positive, high = np.array([list(p.values()) for p in row["positives"]], np.int64).T
                low = -(-share * high // 100)  # 100 * score >= share * positive score
            reach = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * width
            kind = np.float64 if reach < 2**53 else np.longdouble  # either holds every score exactly
            queries, tree = queries[place].astype(kind), PackedTree(vectors.astype(kind))
            same = lambda who, rows: own_labels[place[who], None] == labels[None, rows]
            allowed = (lambda who, rows: same(who, rows) & (own[place[who], None] != ids[None, rows])) if share is None else (
                lambda who, rows: ~same(who, rows))
            scores, found = tree.search(queries, ids, allowed, low.astype(kind), high.astype(kind), k)
            at, rank = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), row["chunk"])), pa.array(place[at]), pa.array(own[place[at]]), pa.array(positive[at]),
                pa.array(high[at].astype(np.int64) if share is not None else np.zeros(len(at), np.int64)),
                pa.array(found[at, rank]), pa.array(scores[at, rank].astype(np.int64))],
                ["chunk", "place", "anchor_id", "positive_id", "positive_score", "found_id", "score"])

    return search


FOUND = "chunk long, place long, anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _first(df: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "found_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(items: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                        scale: int = 256) -> DataFrame:
    """Hard negatives for the rows of ``items`` (``vec_id``, ``label``, ``embedding``) that ``anchors`` selects.

    Components are scaled and rounded down to whole numbers, so scores are exact. An anchor's positives are the first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels come back that score at
    least ``share`` percent of the positive and no more than it: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``. Higher scores come first, ties by smaller id.

    Rows take no part without an id, a label or a vector, or with a missing or infinite component. Shorter vectors count
    as filled up with zeros. Rows that repeat an anchor's id are not its positives; an anchor row given twice is searched
    twice. Scores must fit a long. An empty table, or one without anchors, gives an empty result. All anchors meet all
    rows, block by block, so the work grows with both.
    """
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    parts = max(1, -(-rows.count() // BLOCK))
    packed = lambda df, most: map_batches(df.select("vec_id", "label", "vector"), _pack(most), PACKED)
    lane = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)).cast("int")
    blocks = checkpointed(packed(rows.repartitionByRange(parts, F.get("vector", F.lit(0)), "vec_id"), BLOCK).withColumn("lane", lane))
    chunks = checkpointed(packed(rows.where("is_anchor"), CHUNK).select(
        *[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vectors", "width")], F.monotonically_increasing_id().alias("chunk")))
    # Every chunk of anchors goes to every lane, and each block is in one lane.
    against = lambda queries: queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(blocks, "lane").drop("lane")
    near = _first(map_batches(against(chunks), _searched(positives, None), FOUND), ["chunk", "place"], positives)
    wanted = near.groupBy("chunk").agg(F.collect_list(F.struct("place", "found_id", "score")).alias("positives"))
    hard = map_batches(against(checkpointed(wanted).join(chunks, "chunk")), _searched(negatives, share), FOUND)
    return _first(hard, ["chunk", "place", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
