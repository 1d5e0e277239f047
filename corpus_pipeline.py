"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the folder of the landed tables. Documents keep
their columns until the last stage packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylake.llm import language_gru, line_alignment, packing, simhash_anchors, source_mix
from delaylake.llm.common import checkpointed, read_table
from delaylake.llm.queries import tokenizer_file
from delaylake.plans.workspace import run_folder

#: Documents whose language is less sure than this are not kept. Very short clean texts score 0.4 or so.
LEAST_LANGUAGE_SCORE = 0.35


def closed(docs: DataFrame, *columns: str) -> DataFrame:
    """``text`` and the named columns, with all but the text in one column ``document``, whatever names they have."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("document"), "text", *columns)


def opened(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows made by ``closed``."""
    return found.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and mixed-up ones go.

    Ids may be missing or repeated. Without any labelled document no language is known, and all go.
    """
    found = language_gru.predict_languages(closed(docs), language_gru.fit_languages(docs))
    return opened(found.where((F.col("lang_pred") != language_gru.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)), docs)


def without_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those with no word left go.

    Documents without an id stay as they are; rows that repeat one are treated alike.
    """
    found = line_alignment.remove_shared_passages(closed(docs, "doc_id"))
    changed = F.col("removed_lines") > 0
    length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("document.n_chars"))
    return opened(found.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "document", F.col("document").withField("n_chars", length)), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of near duplicates.

    Rows are told apart by a key of their own, so ids may be missing or repeated; a missing one comes last.
    """
    # Kept once, since the keys would change where the table is read in other splits.
    rows = checkpointed(closed(docs, "doc_id").withColumn("_row", F.monotonically_increasing_id()))
    found = simhash_anchors.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    first = rows.select("_row", order.alias("order")).join(
        found.select(F.col("doc_id").alias("_row"), "component_id"), "_row").groupBy("component_id").agg(F.min("order").alias("first"))
    return opened(rows.join(first.select(F.col("first._row").alias("_row")), "_row", "left_semi"), docs)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Documents are told apart by id, source and text together, so ids may be missing or repeated. Rows that are alike in
    all three take the copies found for them in turn.
    """
    rows = closed(docs, "doc_id", "source").withColumn("_key", F.xxhash64("doc_id", F.lit(0), "source", F.lit(0), "text"))
    copies = source_mix.mix_sources(rows.select(F.col("_key").alias("doc_id"), "text", "source")).groupBy(
        F.col("doc_id").alias("_key")).agg(F.sort_array(F.collect_list(F.col("copies").cast("int"))).alias("_copies")).where(
        F.exists("_copies", lambda n: n > 0))
    turn = F.row_number().over(Window.partitionBy("_key").orderBy("doc_id"))
    taken = rows.join(copies, "_key").withColumn("_taken", F.element_at("_copies", turn))
    return opened(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_taken")))), docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces packed into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("shared passages", without_shared_passages),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_to_targets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written to the shared folder and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
