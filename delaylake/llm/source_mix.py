"""Mixing documents of several sources to target token counts by entropy balancing.

Each document gets a rate, the number of copies wanted of it. Among all rates that meet the token target of every source
and stay within the most copies allowed, entropy balancing takes those closest to one copy each in relative entropy, where
a document counts by the square root of its size. They are exponentially tilted: the logarithm of a rate is the multiplier
of its source times the root of the document's size. The multipliers minimize a convex dual. Newton steps solve it, each
summing the dual's gradient and curvature over all documents. Rates are then rounded into whole copies so that the errors
of neighbours cancel, and small documents make up what is left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylake.llm.common import WORD, checkpointed

#: Rates are held as whole multiples of this part of a copy, so that sums don't depend on their order.
UNIT = 1 << 20
#: A source is balanced when its tokens are within this share of their target.
TOLERANCE = 1e-6
#: Parts of a source that are worked on side by side, since one source may hold much of a corpus.
PARTS = 256


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Target tokens of each source (``source``, ``tokens``).

    Sources in code-point order, NULL last, get ``weights`` in turn and share all tokens by weight. A target stops at
    ``most`` times its source's tokens, and the excess is shared again by weight until no target is above.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    # A source is full if its tokens for each unit of weight are few. In that order, find how many are full.
    ratio = F.col("tokens") / F.col("weight")
    upto = Window.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spread = sizes.withColumn("weight", weight).withColumns({
        "all_tokens": F.sum("tokens").over(everything), "all_weight": F.sum("weight").over(everything),
        "full_tokens": F.coalesce(F.sum("tokens").over(upto), F.lit(0)),
        "full_weight": F.coalesce(F.sum("weight").over(upto), F.lit(0)), "place": F.count("*").over(upto)})
    left = F.col("all_tokens") - most * F.col("full_tokens")
    level = left / (F.col("all_weight") - F.col("full_weight"))
    marked = spread.withColumn("level", level).withColumn("full", level * F.col("weight") > most * F.col("tokens"))
    shared = F.min(F.when(~F.col("full"), F.struct("place", "level"))).over(everything)["level"]
    return marked.select("source", "tokens", F.when(F.col("full"), most * F.col("tokens").cast("double")).otherwise(
        shared * F.col("weight")).alias("target"))


def tilted_rate(size: Column, tilt: Column, most: int) -> Column:
    """Copies wanted of a document of ``size`` tokens in a source with the multiplier ``tilt``."""
    return F.exp(F.least(F.lit(math.log(most)), tilt * F.sqrt(size)))


def balanced_tilts(rows: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``targets`` (``source_key``, ``tokens``, ``target``) with the ``tilt`` of each source that meets its target.

    ``rows`` hold a ``source_key`` and ``size`` for each document. The tokens taken grow with the tilt, so every step also
    narrows the range that holds the solution, and a Newton step that leaves it is replaced by its middle. Targets that need
    the most copies of every document get that at once. A source without tokens keeps a tilt of zero.
    """
    sizes = checkpointed(rows.where("size > 0").groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")))
    tilt, target, limit = F.col("tilt"), F.col("target"), math.log(most)  # a tilt of log(most) takes the most of any size
    full = target >= most * F.col("tokens") * (1 - TOLERANCE)
    state = targets.withColumns({"low": F.lit(-limit * 100), "high": F.lit(limit), "tilt": F.when(full, limit).otherwise(0.0),
                                 "open": (F.col("tokens") > 0) & ~full})
    while not (state := checkpointed(state)).where("open").isEmpty():
        rate = tilted_rate(F.col("size"), tilt, most)
        tokens = F.col("n") * F.col("size") * rate
        total = lambda x: F.sum(F.round(x * 1024).cast("decimal(38,0)")).cast("double") / 1024  # whole numbers add up alike in any order
        sums = sizes.join(state.where("open").select("source_key", "tilt"), "source_key").groupBy("source_key").agg(
            total(tokens).alias("taken"), total(F.when(rate < most, tokens * F.sqrt("size")).otherwise(0.0)).alias("slope"))
        over = F.col("taken") - target
        low, high = F.when(over < 0, tilt).otherwise(F.col("low")), F.when(over > 0, tilt).otherwise(F.col("high"))
        newton = tilt - F.try_divide(over, "slope")
        moved = state.where("open").join(sums, "source_key").withColumns({"low": low, "high": high, "newton": newton}).withColumn(
            "open", (F.abs(over) > TOLERANCE * target) & (F.col("high") - F.col("low") > 1e-15))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        step = F.when(~F.col("open"), tilt).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = state.where("not open").union(moved.withColumn("tilt", step).select(state.columns))
    return state.drop("low", "high", "open")


def _running(df: DataFrame, value: Column, parts: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Sum of ``value`` over the rows before each row of its source, by ``parts`` and then ``order``.

    Parts are summed first, so the rows of a large source are spread over many tasks.
    """
    df = df.withColumn("_value", value)
    by = ["source_key", *parts]
    before = Window.partitionBy("source_key").orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*by).agg(F.sum("_value").alias("_sum")).select(
        *by, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0))).join(starts, by).withColumn(
        name, F.col("_before") + F.col("_within")).drop("_value", "_within", "_before")


def _with_source_facts(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` joined with the one row of their source in ``facts``, part by part, so that no source is one task's work."""
    return rows.join(facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["source_key", "part"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """How many ``copies`` of each row of ``docs`` (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size`` (words; NULL text has none), ``source``, ``source_size``, ``target`` and ``copies`` (0 to
    ``most``). NULL is a source of its own. The result depends on the rows and ``seed`` only; rows that repeat an id are
    rounded each. Other columns are ignored. An empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size")).withColumn(
        "source_key", F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("tokens"))
    targets = source_targets(sizes, weights, most).select(
        F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("source_key"), "tokens", "target")
    tilts = balanced_tilts(rows, targets, most).withColumnRenamed("tokens", "source_size")
    rows = rows.withColumn("random", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = _with_source_facts(rows.withColumn("part", F.pmod("random", F.lit(PARTS)).cast("int")), tilts).withColumn(
        "rate", F.round(tilted_rate(F.col("size"), F.col("tilt"), most) * UNIT).cast("long"))
    # Documents of like size follow each other, largest first: what one is rounded up, the next is rounded down.
    rows = rows.withColumn("class", -F.floor(4 * F.log2(F.col("size") + 1)).cast("int"))
    order = [F.desc("size"), "random", "doc_id"]
    rows = _running(rows, F.col("rate"), ["class", "part"], order, "before")
    whole = lambda x: F.floor((x + UNIT // 2) / F.lit(UNIT)).cast("long")
    rows = checkpointed(rows.withColumn("copies", whole(F.col("before") + F.col("rate")) - whole(F.col("before"))))
    missing = rows.groupBy("source_key").agg(
        (F.round(F.first("target")) - F.sum(F.col("copies") * F.col("size"))).cast("long").alias("missing"))
    rows = _with_source_facts(rows, missing)
    # Documents that can change by one copy do so, smallest first, as long as their sizes fit into what is missing.
    able = F.when(F.col("missing") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0) & (
        F.col("size") <= F.abs("missing"))
    rows = _running(rows.withColumn("able", able).withColumn("class", -F.col("class")),
                    F.when(F.col("able"), F.col("size")).otherwise(0), ["class", "part"], ["size", "random", "doc_id"], "used")
    change = F.when(F.col("able") & (F.col("used") + F.col("size") <= F.abs("missing")), F.signum("missing")).otherwise(0)
    return rows.select("doc_id", "size", "source", "source_size", "target", (F.col("copies") + change).cast("long").alias("copies"))
