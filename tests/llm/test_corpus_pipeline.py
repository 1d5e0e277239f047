"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def invented(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


def test_near_duplicates_without_own_ids(spark):
    rng = random.Random(1)
    a, b, c, d, e = (invented(rng, 80) for _ in range(5))
    rows = [(None, a, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (None, e, "x"), (9, e, "x"), (8, e, "x"), (None, a, "x")]
    found = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, found)) == Counter([(None, a, "x"), (None, b, "x"), (7, c, "x"), (7, d, "x"), (8, e, "x")])


def test_mix_without_own_ids(spark):
    rng = random.Random(2)
    texts = [invented(rng, rng.randint(5, 60)) for _ in range(300)]
    rows = [(None if k % 3 else k % 10, t, "abc"[k % 3 if k % 2 else 0]) for k, t in enumerate(texts)] + [(None, "two words", None)] * 9
    docs = spark.createDataFrame(rows, SCHEMA)
    found = corpus_pipeline.mixed_to_targets(spark, docs, "").collect()
    took, size = Counter(), Counter()
    for r in found:
        took[r["source"]] += len(r["text"].split())
    for _, text, source in rows:
        size[source] += len(text.split())
    assert set(map(tuple, found)) <= set(rows) and any(r["doc_id"] is None for r in found)
    targets = {r["source"]: r["target"] for r in corpus_pipeline.source_mix.mix_sources(docs).collect()}
    assert all(abs(took[s] - targets[s]) <= 60 for s in size)


def test_language_stage_without_ids_and_with_columns_of_its_own_names(spark):
    rng = random.Random(4)
    speak = {"en": ["the ", "and ", "ing ", "of "], "de": ["ung ", "der ", "und ", "sch "]}
    rows = [(None if k % 2 else 5, "".join(rng.choices(speak[lang], k=60)), lang, "mine", 7.5, k)
            for k, lang in enumerate(["en", "de"] * 60)]
    rows += [(None, "123 456", None, "mine", 7.5, -1), (None, None, "en", "mine", 7.5, -2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double, _row long")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter(map(tuple, found.collect())) == Counter(rows[:-2])


def test_every_stage_takes_an_empty_table_and_clashing_names(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, removed_lines string, partners int, _row int, _key string"
    text = "some words that stand in one document only " * 3
    docs = spark.createDataFrame([(1, text, "en", "s", len(text), "r", 3, 4, "k"), (None, text + "more", "en", "s", 5, "r", 3, 4, "k")], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0
        if name != "language":
            found = stage(spark, docs, "")
            assert found.columns == docs.columns and {tuple(r)[5:] for r in found.collect()} == {("r", 3, 4, "k")}, name
