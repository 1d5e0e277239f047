"""The prefix trie of a table of conversations: what they share from their first turn on.

Conversations are sequences of turns, known by 128-bit hashes of all their prefixes. The trie is a z-fast trie held as a
table: chains of turns without a branch or an end are one node, filed under the prefix at its handle, the depth in its
edge that the highest power of two divides. A conversation finds its exit node by fat binary search over these handles,
in as many steps as its length has binary digits. Conversations are inserted in batches: of all that leave the trie at the
same place with the same next turn, one goes in, chosen at random by its hash, and the others search on below it. That
takes a number of batches logarithmic in their number. At the end edges are expanded into a node for every prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.executors import ensure_importable
from delaylake.llm.common import WORD, checkpointed

#: Bytes of a prefix hash.
HASH = 16
#: Ids of equal conversations are joined in spans of this many before their list is hashed.
SPAN_BITS = 16


def _map_groups(df: DataFrame, key: str, order: list[str], function, schema: str) -> DataFrame:
    """``function(key, rows)`` for each key, with its rows streamed in order, so that no group is held in memory."""
    ensure_importable(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held = []
        for value, group in groupby(rows, itemgetter(0)):
            held.append(function(value, group))
            if len(held) == 1000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "string": pa.string()}
    names, types = zip(*((n, kinds[t]) for n, t in (c.split(" ") for c in schema.split(", "))), strict=True)
    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(run, schema)


def _prefixes(conv_id: int, turns: Iterator[tuple]) -> tuple:
    """Chained hashes of a conversation's prefixes, and the words in each of them."""
    path, upto, last, words = bytearray(), [0], b"", 0
    for *_, digest, n in turns:
        last = hashlib.blake2b(last + digest, digest_size=HASH).digest()
        words += n
        path += last
        upto.append(words)
    return conv_id, bytes(path), upto


def _hashed_list(sequence: bytes, spans: Iterator[tuple]) -> tuple:
    digest = hashlib.sha256()
    for place, (_, _, ids) in enumerate(spans):
        digest.update(("," * (place > 0) + ids).encode())
    return sequence, digest.hexdigest()


def nothing() -> Column:
    """The hash of no turns."""
    return F.expr("x''")


def prefix(path: Column | str, depth: Column) -> Column:
    """The hash of the first ``depth`` turns; nothing for none."""
    return F.when(depth > 0, F.substring(path, (depth - 1) * HASH + 1, F.lit(HASH))).otherwise(nothing())


def fattest(after: Column, upto: Column) -> Column:
    """The number in (``after``, ``upto``] that the highest power of two divides."""
    bits = F.length(F.bin(after.bitwiseXOR(upto))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", upto, bits), bits)


def _with_handles(nodes: DataFrame) -> DataFrame:
    """Nodes with the ``extent`` and ``handle`` of their edges; ``path`` starts below ``low``."""
    return nodes.withColumn("extent", prefix("path", F.col("high") - F.col("low"))).withColumn(
        "handle", prefix("path", fattest(F.col("low"), F.col("high")) - F.col("low")))


def _exits(pending: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Fat binary search: where each sequence leaves the trie, as ``node`` and ``depth``, the turns they have in common.

    ``known`` is a depth at which the sequence is known to pass the end of an edge.
    """
    handles = nodes.where("high > 0").select("handle", F.col("high").alias("reached"), F.col("extent").alias("passed"))
    found = pending.withColumns({"after": F.col("known"), "until": F.col("length"), "node": prefix("path", F.col("known"))})
    for _ in range(longest.bit_length()):
        middle = fattest(F.col("after"), F.col("until"))
        probe = F.when(F.col("after") < F.col("until"), prefix("path", middle))
        found = found.withColumn("middle", middle).withColumn("handle", probe).join(handles, "handle", "left").withColumns({
            "after": F.coalesce("reached", "after"), "node": F.coalesce("passed", "node"),
            "until": F.when(F.col("reached").isNotNull() | F.col("handle").isNull(), F.col("until")).otherwise(F.col("middle") - 1)}).drop(
            "handle", "reached", "passed", "middle")
    # The search ends at the last edge passed by its handle. The sequence may go on along one of the edges below.
    below = nodes.where("high > 0").select(prefix("path", F.lit(1)).alias("next"), F.col("extent").alias("entered"))
    found = found.withColumn("next", F.when(F.col("after") < F.col("length"), prefix("path", F.col("after") + 1))).join(
        below, "next", "left").withColumn("node", F.coalesce("entered", "node")).drop("next", "entered")
    edges = nodes.select(F.col("extent").alias("node"), "low", "high", F.col("path").alias("edge"))
    same = lambda d: prefix("path", d) == prefix("edge", d - F.col("low"))
    last = F.least("high", "length")
    common = F.when(F.col("low") < last, F.size(F.filter(F.sequence(F.col("low") + 1, last), same))).otherwise(0)
    return found.drop("after", "until").join(edges, "node").withColumn("depth", F.col("low") + common).drop("low", "edge")


def _cut(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """``nodes`` with their edges cut at the given depths (``node``, ``depth``)."""
    cuts = places.groupBy(F.col("node").alias("extent")).agg(F.sort_array(F.collect_set("depth")).alias("cuts"))
    ends = F.concat(F.coalesce("cuts", F.array().cast("array<int>")), F.array("high"))
    pieces = nodes.join(cuts, "extent", "left").withColumn("ends", ends).select(
        "*", F.posexplode("ends").alias("at", "end")).withColumn("start", F.coalesce(F.get("ends", F.col("at") - 1), "low"))
    skip, turns = F.col("start") - F.col("low"), F.col("end") - F.col("start")
    return pieces.select(
        F.col("start").alias("low"), F.col("end").alias("high"), F.substring("path", skip * HASH + 1, turns * HASH).alias("path"),
        F.slice("upto", skip + 1, turns + 1).alias("upto"),
        F.when(F.col("at") > 0, prefix("path", skip)).otherwise(F.col("parent")).alias("parent"))


def build_trie(sequences: DataFrame) -> DataFrame:
    """The compacted trie of distinct sequences (``sequence``, ``length``, ``path``, ``upto``).

    Returns a row for each node: its edge from depth ``low`` to ``high``, the hashes (``path``) and words (``upto``) along it,
    its ``extent`` and that of its ``parent``.
    """
    kept = ["low", "high", "path", "upto", "parent"]
    root = sequences.sparkSession.range(1).select(
        F.lit(0).alias("low"), F.lit(0).alias("high"), nothing().alias("path"), F.array(F.lit(0).cast("long")).alias("upto"),
        F.lit(None).cast("binary").alias("parent"))
    nodes = checkpointed(_with_handles(root))
    pending = sequences.where("length > 0").withColumn("known", F.lit(0))
    longest = sequences.agg(F.max("length")).first()[0] or 0
    while not pending.isEmpty():
        left = checkpointed(_exits(pending, nodes, longest))
        rest = left.where("depth < length").withColumn("next", prefix("path", F.col("depth") + 1))
        chosen = rest.groupBy("next").agg(F.min("sequence").alias("chosen"))
        rest = checkpointed(rest.join(chosen, "next").withColumn("goes_in", F.col("sequence") == F.col("chosen")))
        turns = F.col("length") - F.col("depth")
        leaves = rest.where("goes_in").select(
            F.col("depth").alias("low"), F.col("length").alias("high"),
            F.substring("path", F.col("depth") * HASH + 1, turns * HASH).alias("path"),
            F.slice("upto", F.col("depth") + 1, turns + 1).alias("upto"), prefix("path", F.col("depth")).alias("parent"))
        nodes = checkpointed(_with_handles(_cut(nodes, left.where("depth < high").select("node", "depth")).select(kept).union(leaves)))
        pending = rest.where("not goes_in").select("sequence", "length", "path", "upto", F.col("depth").alias("known"))
    return nodes.drop("handle")


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Totals of every node over its subtree: members, least member, leaves, words of members and words on edges.

    In each step a node adds the totals of those that lie 1, 2, 4, ... nodes below it, so few steps reach any depth.
    """
    sums = {"n_convs": F.sum, "conv_id": F.min, "n_leaves": F.sum, "member_words": F.sum, "edge_words": F.sum}
    nodes = nodes.withColumn("jump", F.col("parent"))
    while not (below := nodes.where("jump is not null")).isEmpty():
        added = below.groupBy(F.col("jump").alias("extent")).agg(*[f(c).alias(f"more_{c}") for c, f in sums.items()])
        further = nodes.where("length(extent) > 0").select(F.col("extent").alias("jump"), F.col("jump").alias("next_jump"))
        both = {c: F.least(c, f"more_{c}") if f is F.min else F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c, f in sums.items()}
        nodes = checkpointed(nodes.join(added, "extent", "left").withColumns(both).drop(*[f"more_{c}" for c in sums]).join(
            further, "jump", "left").drop("jump").withColumnRenamed("next_jump", "jump"))
    return nodes.drop("jump")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, NULL first, and repeated numbers by role and a hash of the text; NULL roles and texts are
    empty. ``conversations`` (``conv_id``) may add conversations without turns. Members of a node are the conversations
    that begin with its turns; all are members of the root. Returns ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (NULL for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the subtree),
    ``saved_tokens`` (words that sharing the turns of the subtree saves) and ``ends_sha256`` (hash of the sorted,
    comma-joined ids of the conversations that end here). Rows without a ``conv_id`` belong to no conversation; other
    columns are ignored; without conversations there is no node. Texts are hashed where they are read. Of a conversation,
    24 bytes for each turn must fit in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce("turn", F.lit(-(1 << 63))).alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    hashed = _map_groups(digests, "conv_id", ["turn", "role", "digest"], _prefixes, "conv_id long, path binary, upto array<long>")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        hashed = ids.join(hashed, "conv_id", "full").withColumns({
            "path": F.coalesce("path", nothing()), "upto": F.coalesce("upto", F.array(F.lit(0).cast("long")))})
    length = (F.octet_length("path") / HASH).cast("int")
    members = checkpointed(hashed.withColumn("length", length).withColumn("sequence", prefix("path", length)))
    sequences = checkpointed(members.groupBy("sequence").agg(
        F.count("*").alias("n"), F.min("conv_id").alias("least"), F.first("length").alias("length"), F.first("path").alias("path"),
        F.first("upto").alias("upto")))
    if sequences.isEmpty():
        return sequences.select(
            F.col("least").alias("conv_id"), F.col("n").alias("depth"), F.col("n").alias("parent_conv_id"), F.col("n").alias("n_convs"),
            F.col("n").alias("n_children"), F.col("n").alias("n_leaves"), F.col("n").alias("saved_tokens"), F.lit("").alias("ends_sha256"))
    spans = members.groupBy("sequence", F.shiftright("conv_id", SPAN_BITS).alias("span")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ends = _map_groups(spans, "sequence", ["span"], _hashed_list, "sequence binary, ends_sha256 string")

    nodes = build_trie(sequences.select("sequence", "length", "path", "upto"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("extent")).agg(F.count("*").alias("n_children"))
    words = F.col("n") * F.element_at("all_words", -1)
    own = nodes.join(children, "extent", "left").join(
        sequences.select(F.col("sequence").alias("extent"), "n", F.col("least").alias("conv_id"), F.col("upto").alias("all_words")),
        "extent", "left").select(
        "extent", "parent", "low", "high", "upto", "conv_id", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("n", F.lit(0)).alias("n_convs"), F.col("n_children").isNull().cast("long").alias("n_leaves"),
        F.coalesce(words, F.lit(0)).alias("member_words"), (F.element_at("upto", -1) - F.col("upto")[0]).alias("edge_words"))
    summed = _subtree_sums(checkpointed(own))
    above = summed.select(F.col("extent").alias("parent"), F.col("conv_id").alias("above"))
    depths = F.when(F.col("high") > 0, F.sequence(F.col("low") + 1, "high")).otherwise(F.array(F.lit(0)))
    each = summed.join(ends.withColumnRenamed("sequence", "extent"), "extent", "left").join(above, "parent", "left").select(
        "*", F.explode(depths).alias("depth"))
    before = F.coalesce(F.get("upto", F.col("depth") - 1 - F.col("low")), F.lit(0))  # words above this depth
    last = F.col("depth") == F.col("high")
    saved = F.col("member_words") - F.col("n_convs") * before - F.col("edge_words") + before - F.col("upto")[0]
    return each.select(
        "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == F.col("low") + 1, F.col("above")).when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        F.when(F.col("depth") > 0, saved).otherwise(F.col("member_words") - F.col("edge_words")).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.sha2(nothing(), 256))).otherwise(F.sha2(nothing(), 256)).alias("ends_sha256"))
