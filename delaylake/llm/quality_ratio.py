"""Judging documents by how much likelier their characters are in trusted text than in the raw corpus.

The grams of a text are its words cut into pieces of up to three characters, so every character is in exactly one gram and
even words that never recur are made of known ones. They are hashed into buckets. Their counts over the trusted documents
and over the whole corpus give two multinomials; a document's score is its log-likelihood ratio for each gram. Simple
counts of words, symbols and repetitions go with it and rule out very short and very repetitive texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylake.llm.common import WORD, bound, checkpointed, words_of

SYMBOLS = r"[#*$%&|<>]"
#: A gram: up to three characters of a word.
GRAM = WORD.removesuffix("+") + "{1,3}"


def hashed_grams(text: Column, buckets: int) -> Column:
    """The bucket of every gram of a text."""
    return F.transform(F.regexp_extract_all(text, F.lit(GRAM), 0), lambda g: F.pmod(F.xxhash64(g), F.lit(buckets)).cast("int"))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs twice or more in the text."""
    bits = F.length(F.bin(F.size(words)))  # enough for a position; the rest of a long holds the window's hash
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, at: F.call_function("shiftleft", F.xxhash64(w, words[at + 1], words[at + 2]), bits).bitwiseOR(at.cast("long")))
    hashed = lambda x: F.call_function("shiftrightunsigned", x, bits)
    place = lambda x: x.bitwiseAND(mask).cast("int")

    def equal(x: Column, y: Column) -> Column:
        """Whether two windows are equal; their words are compared where the hashes meet."""
        same = hashed(x) == hashed(y)
        for k in range(3):
            same = same & (F.get(words, place(x) + k) == F.get(words, place(y) + k))
        return F.coalesce(same, F.lit(False))

    again = lambda s: F.filter(s, lambda x, at: equal(x, F.get(s, at + 1)) | equal(x, F.get(s, at - 1)))
    places = F.sort_array(F.transform(bound(F.sort_array(windows), again), lambda x: x.bitwiseAND(mask)))
    start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        at.alias("last"), (s["n"] + F.least(F.lit(3).cast("long"), at - s["last"])).alias("n")), lambda s: s["n"])


def _with_word(line: Column) -> Column:
    return F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0


def gram_weights(docs: DataFrame, trusted: DataFrame, buckets: int, prior: float) -> DataFrame:
    """One row with the array ``weights``: for each bucket the log ratio of its trusted to its raw share.

    Trusted counts are smoothed towards the raw shares with the weight of ``prior`` grams, raw counts by one.
    """
    grams = docs.join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left").select(
        F.explode(hashed_grams(F.col("text"), buckets)).alias("bucket"), "trusted")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").select(
        "bucket", (F.coalesce("raw", F.lit(0)) + 1).alias("raw"), F.coalesce("target", F.lit(0)).alias("target"))
    table = every.agg(F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("t"), F.sum("raw").alias("raw"),
                      F.sum("target").alias("target"))
    share = lambda x: x["raw"] / F.col("raw")
    return table.select(F.transform("t", lambda x: F.log((x["target"] + prior * share(x)) / (
        F.col("target") + prior) / share(x))).alias("weights"))


def judge_quality(docs: DataFrame, labels: DataFrame, threshold: float = -1.0, buckets: int = 1 << 14,
                  most_trusted: int = 20_000, prior: float = 1000.0) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) and say whether it is ``kept``.

    Trusted text is that of documents that ``labels`` (``doc_id``, ``quality``) marks 1, at most ``most_trusted`` of them,
    chosen by a hash of their id; the corpus counts cover all documents. Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``, ``base_failed``
    (under 50 words, or over half of them in repeated three-word windows), ``kept`` and ``score``. A document is kept if
    it didn't fail and scores ``threshold`` or more. NULL and empty texts have no words and fail. Without any trusted
    document all score zero. Repeated rows each come back; other columns are ignored.
    """
    trusted = checkpointed(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_trusted))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    weights = checkpointed(gram_weights(rows, trusted, buckets, prior))
    text, words = F.col("text"), words_of(F.col("text"))
    lines = F.filter(F.split(text, "\n", -1), _with_word)
    count = lambda x: x.cast("long")
    score = bound(hashed_grams(text, buckets), lambda g: F.when(F.size(g) > 0, F.aggregate(
        g, F.lit(0.0), lambda total, x: total + F.col("weights")[x]) / F.size(g)).otherwise(0.0))
    facts = bound(words, lambda w: F.struct(
        count(F.size(w)).alias("n_words"), count(F.length(F.array_join(w, ""))).alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    judged = rows.withColumn("weights", weights.scalar()).select(
        "doc_id", facts.alias("facts"), score.alias("score"), count(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
        count(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"))
    failed = (F.col("facts.n_words") < 50) | (100 * F.col("facts.n_repeat_words") > 50 * F.col("facts.n_words"))
    return judged.select("doc_id", "facts.n_words", "facts.word_chars", "n_symbols", "n_dup_lines", "facts.n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("score") >= threshold)).alias("kept"),
                         "score")
