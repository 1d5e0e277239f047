"""Corpus jobs over the landed tables, each with the settings it runs with in production.

Every job takes a session and the folder of the tables (``documents``, ``pages``, ``labels``) and covers the whole table.
Tokenizer files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm import (
    exact_duplicates,
    exact_shuffle,
    language_gru,
    line_alignment,
    main_text,
    packing,
    quality_ratio,
    simhash_anchors,
    source_mix,
    token_counts,
    weighted_sampling,
)
from delaylake.llm.common import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-sampling fingerprints of all documents, compared with an edited text and with the next document."""
    return weighted_sampling.fingerprints_beside_edits(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by the likelihood of their words in trusted text."""
    return quality_ratio.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def documents_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has, and the documents they shared them with."""
    found = line_alignment.remove_shared_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "removed_lines", "partners", "text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt uniformly into 24 shards of equally many rows."""
    return exact_shuffle.shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from four fifths of them; the others are held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    tagger = language_gru.fit_languages(docs.where("not held_out"))
    return language_gru.predict_languages(docs.select("doc_id", "text", "held_out"), tagger).drop("text")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a sequence of 2048."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints at most four bits apart."""
    return simhash_anchors.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents with the same text stays: the one with the largest id."""
    return exact_duplicates.find_exact_duplicates(read_table(spark, data_dir, "documents"))
