"""Corpus operators on inputs they were not made for: outlying ids, pages of unknown make, and other tokenizers."""

import itertools
import os
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylake.llm import html_blocks, main_text, packing, token_counts, tokens, weighted_sampling

ARTICLE = ("A walk along the river", "The path follows the river for three miles and then climbs to the old mill.",
           "Most visitors turn back there, although the best view lies a little further on.")
TITLE, FIRST, SECOND = ARTICLE
FOOT = "<footer><p>&copy; The walkers</p></footer>"


def test_blocks_stay_even_with_an_outlying_id(spark):
    ids = spark.range(2000).union(spark.range(10**12, 10**12 + 1)).union(spark.createDataFrame([(None,)], "id long"))
    rows, order = weighted_sampling.with_next(ids.select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")), 100)
    sizes = [r["count"] for r in rows.where("not guest").groupBy("block").count().collect()]
    assert sum(sizes) == 2002 and len(sizes) >= 15 and max(sizes) <= 200
    after = {r["doc_id"]: r["next"] for r in rows.withColumn("next", F.lead("text").over(order)).where("not guest").collect()}
    assert after == {k: str(k - 1) for k in range(1, 2000)} | {10**12: "1999", 0: "", None: str(10**12)}


@pytest.mark.parametrize("page", [
    f"<body><article><h1>{TITLE}</h1><svg class='icon'><path d='M0 0'><p>{FIRST}</p><p>{SECOND}</p></article>{FOOT}",
    f"<body><article><h1>{TITLE}</h1><svg><title>x</title><p>{FIRST}</p><p>{SECOND}<svg><text>drawn</text></svg></p></article>{FOOT}",
    f"<body><article><h1>{TITLE}</h1><p>{FIRST}</p><video src=x><p>{SECOND}</p></article>{FOOT}",
    f"<body><article><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p></article>"
    f"<div id='disqus_thread'><p>I went there last week and it rained all day.</p></div>{FOOT}",
    f"<body><article><h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p><div class='bio'><p>Ann writes about rivers and lives in a mill.</p></div>"
    f"</article>{FOOT}",
    f"<article><h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}</article>",
])
def test_hand_written_pages(page):
    found = html_blocks.blocks(page)
    assert [b.text for b, keep in zip(found, main_text.trained_field().inside(found), strict=True) if keep] == list(ARTICLE)


def test_markup_inside_a_drawing_is_passed_over():
    page = "<p>Before</p><svg><foreignObject><div>drawn</div></foreignObject><text>drawn</text></svg><p>After</p>"
    assert [b.text for b in html_blocks.blocks(page)] == ["Before", "After"]


def test_decoded_labels_are_the_best_of_all():
    field = main_text.trained_field()
    page = html_blocks.blocks("<nav><a href=x>Home</a></nav><div><h1>A title</h1>Some text here, and more.<ul><li>One<li>Two</ul></div><p>End of it.")

    def score(labels):
        own = [field._sum(main_text.path_features(b.path) + main_text.text_features(b))[y] for b, y in zip(page, labels, strict=True)]
        return sum(own) + field.start[labels[0]] + sum(field.moves[a][b] for a, b in itertools.pairwise(labels))

    best = max(itertools.product((0, 1), repeat=len(page)), key=score)
    assert field.inside(page) == [bool(y) for y in best]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_any_tokenizer_file_gives_the_library_result(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    count, encode = token_counts.Counter(definition, token_counts.whole_tokens(library, definition)), packing.Encoder(definition)
    for text in (tokens.PROBE, "Don't SHOUT at 1234 people  twice", "x" * 5000 + " y", "日本 ok", "a\n\n b"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert count(text) == len(ids)
        assert encode(text) == struct.pack(f"<{len(ids)}I", *ids)
    assert count.splits != encode.splits
