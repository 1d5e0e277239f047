"""Corpus operators against brute-force versions, over small rows made up here: odd, repeated, empty and hostile ones."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylake.llm import (
    exact_shuffle,
    html_blocks,
    language_gru,
    line_alignment,
    main_text,
    packing,
    quality_ratio,
    simhash_anchors,
    source_mix,
    token_counts,
    training_pages,
    weighted_sampling,
)
from delaylake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string"
PASSAGE = "\n".join(" ".join(f"{w}{k}" for w in ("one", "two", "three", "four", "five", "six", "seven", "eight")) for k in range(8))


def make_texts():
    """Invented prose with copies, near copies, a shared passage, and texts that are missing, blank or odd."""
    rng = random.Random(3)
    prose = lambda n: "\n".join(" ".join("".join(rng.choices(["ba", "ko", "the ", "lu", "mi"], k=3)) for _ in range(12)) for _ in range(n))
    texts = [prose(rng.randint(1, 12)) for _ in range(60)]
    texts += [texts[0]] * 5 + [texts[1] + " again", prose(2) + "\n" + PASSAGE, PASSAGE + "\n" + prose(3), prose(900)]
    return texts + [None, "", "  \n ", "a", "½ ü 日本 <|endoftext|> it's", "x y\tz", "£$%& ### |", "1234 5678"]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "xy", None if k % 9 == 0 else f"s{k % 4}", None, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components(spark):
    edges = [(1, 2), (2, 3), (9, 3), (5, 6), (6, 5), (7, 7), (None, 1)] + [(k, k + 1) for k in range(20, 60)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(found.collect()) == {1: 1, 2: 1, 3: 1, 9: 1, 5: 5, 6: 5} | dict.fromkeys(range(20, 61), 20)


def test_simhash_links_equal_brute_force(spark, docs, texts, none):
    rows = {r["doc_id"]: r for r in simhash_anchors.near_duplicates(docs).collect()}
    prints = [simhash_anchors.simhash(None if t is None else t.encode(), 4) for t in texts]
    assert [rows[k]["fingerprint"] for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    assert [rows[k]["component_id"] for k in range(len(texts))] == root
    assert simhash_anchors.near_duplicates(none).count() == 0


def test_simhash_finds_every_near_pair(spark):
    rng = np.random.default_rng(0)
    base = rng.integers(-(1 << 63), (1 << 63) - 1, 300)
    flip = [int(sum(1 << int(b) for b in rng.choice(64, 4, replace=False))) for _ in base]
    near = (base.view(np.uint64) ^ np.array(flip, np.uint64)).view(np.int64)
    rows = [(int(b), k) for k, b in enumerate(np.concatenate([base, near]))]
    found = connected_components(simhash_anchors.linked_fingerprints(spark.createDataFrame(rows, "bits long, id long"), 4))
    assert dict(found.collect()) == {k: k % 300 for k in range(600)}


def test_token_counts_equal_library(docs, texts, none):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json")).collect()}
    for k, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (rows[k]["n_tokens"], rows[k]["n_bytes"], rows[k]["over_limit"]) == (n, len((text or "").encode()), n > 2048)
    assert token_counts.count_tokens(none, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_packing_round_trip(docs, texts, none):
    library, pieces = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), {}
    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        pieces.setdefault(r["doc_id"], []).append(r)
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert [(r["piece"], r["start"]) for r in pieces[k]] == list(enumerate(np.cumsum([0, *(r["length"] for r in pieces[k])])[:-1]))
        assert sum(r["length"] for r in pieces[k]) == len(ids) and all(r["length"] == 2048 for r in pieces[k][1:])
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in pieces[k])
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 2048 and len(sequences) <= -(-sum(sequences.values()) // 2048) + 1
    assert packing.pack_documents(none, tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_plan_uses_every_piece():
    rng = random.Random(1)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), 40)}
    plan, used = packing.plan_sequences(counts, 100), Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        for n in lengths:
            used[n] += times
    assert used == counts


def test_shared_passages_leave_the_later_document(docs, texts, none):
    rows = {r["doc_id"]: r for r in line_alignment.remove_shared_passages(docs).collect()}
    later = texts.index(next(t for t in texts if t and t.startswith(PASSAGE)))
    assert rows[later]["text"] == texts[later].removeprefix(PASSAGE + "\n") and rows[later]["partners"] == [later - 1]
    long_copies = [k for k in range(60, 65) if len(texts[0].split()) >= 25]
    assert all(rows[k]["text"] == "" and rows[k]["partners"] == [0] for k in long_copies)
    changed = {later, *range(60, 66)}
    assert all(rows[k]["text"] == t for k, t in enumerate(texts) if k not in changed)
    assert line_alignment.remove_shared_passages(none).count() == 0


def test_crossed_and_repeated_passages_leave_too():
    shared = [{"first": k, "last": k} for k in (8, 9, 0, 1, 2, 4, 5, 6)]
    assert line_alignment.joined_ranges(shared) == [{"first": a, "last": b} for a, b in ((0, 2), (4, 6), (8, 9))]


def test_reordered_copy_is_empty_in_short_time(spark):
    lines = [" ".join(f"r{k}x{j}" for j in range(25)) for k in range(8000)]
    rows = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[::-1]))], "doc_id long, text string")
    assert [r["text"] for r in line_alignment.remove_shared_passages(rows).collect() if r["doc_id"] == 2] == [""]
    began = time.process_time()
    line_alignment.joined_ranges([{"first": k, "last": k} for k in range(8000)])
    assert time.process_time() - began < 1


def test_every_shared_run_of_lines_leaves_whatever_their_lengths(spark):
    rng = random.Random(8)
    lines = [" ".join(f"w{k}x{j}" for j in range(rng.choice((1, 3, 10, 24, 25, 40)))) for k in range(60)]
    texts = []
    for k in range(40):
        own = [f"own {k} {j}" for j in range(5)]
        for _ in range(3):
            at = rng.randrange(60)
            own[rng.randrange(5)] += "\n" + "\n".join(lines[at : at + rng.randint(1, 6)])
        texts.append("\n".join(own))
    rows = line_alignment.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    runs = lambda t: {tuple(t[a:b]) for a in range(len(t)) for b in range(a + 1, len(t) + 1) if len(" ".join(t[a:b]).split()) >= 25}
    holders = Counter(x for t in texts for x in set(t.split("\n")) if len(x.split()) >= 8)
    first = {}
    for k, text in enumerate(texts):
        split, gone, partners = text.split("\n"), set(), set()
        for a in range(len(split)):
            for b in range(a + 1, len(split) + 1):
                if tuple(split[a:b]) in first:
                    gone |= set(range(a, b))
                    partners.add(first[tuple(split[a:b])])
        for partner in partners:
            gone |= set(line_alignment.common_lines(split, texts[partner].split("\n")))
        left = "\n".join(x for at, x in enumerate(split) if at not in gone)
        assert next(r["text"] for r in rows if r["doc_id"] == k) == left
        for run in runs(split) | {(x,) for x in split if 2 <= holders[x] <= 20}:
            first.setdefault(run, k)


def test_overlap_with_an_edit_every_few_lines_leaves(spark):
    line = lambda k: " ".join(f"v{k}x{j}" for j in range(10))
    old = [x for k in range(9) for x in (line(k), "yes", "", f"old {k}")]
    new = [x for k in range(9) for x in (line(k), "yes", "", f"new {k}")]
    other = ["yes", "its own line of text", "yes"]
    rows = spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate((old, new, other))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in line_alignment.remove_shared_passages(rows).collect()}
    assert found[1]["text"].split() == " ".join(f"new {k}" for k in range(9)).split() and found[1]["partners"] == [0]
    assert [found[k]["text"] for k in (0, 2)] == ["\n".join(old), "\n".join(other)]


def test_common_lines_keep_their_order():
    rng = random.Random(4)
    assert line_alignment.common_lines("axbycz", "abc") == [0, 2, 4]
    assert line_alignment.common_lines("xaya", "aa") == [1, 3]
    for _ in range(300):
        a, b = ("".join(rng.choices("abcdef", k=rng.randint(0, 12))) for _ in range(2))
        found = line_alignment.common_lines(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[k] in rest for k in found)
        assert bool(found) == bool(set(a) & set(b))


def test_shards_are_even_and_whole(docs, texts, none):
    rows = exact_shuffle.shuffle_into_shards(docs, shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sorted(rows) == sorted(exact_shuffle.shuffle_into_shards(docs.repartition(3), shards=7).collect())
    assert exact_shuffle.shuffle_into_shards(none).count() == 0


def test_mix_meets_targets(spark, none):
    rng = random.Random(5)
    names = ["a", "b", "c", "d", None]
    rows = [(k, " ".join("w" * rng.randint(1, 200)), None, names[min(4, rng.randint(0, 12) // 2)], None, None) for k in range(900)]
    found = source_mix.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r["copies"] <= 3 and r["size"] == len(rows[r["doc_id"]][1].split())
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    weights, full = dict(zip(names, (5, 2, 1, 5, 2), strict=True)), set()
    while True:
        left = sum(sizes.values()) - 3 * sum(sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else left * weights[s] / sum(weights[x] for x in names if x not in full) for s in names}
        if not (more := {s for s in names if share[s] > 3 * sizes[s] + 1e-6}):
            break
        full |= more
    for s in names:
        assert target[s] == pytest.approx(share[s]) and taken[s] == pytest.approx(share[s], rel=0.01)
    assert source_mix.mix_sources(none).count() == 0


def test_tilts_equal_bisection(spark):
    rng = np.random.default_rng(3)
    sizes = {name: rng.lognormal(4, 1.3, 300).astype(int) for name in "abcd"}
    share = {"a": 0.3, "b": 1.0, "c": 2.4, "d": 3.0}
    key = F.struct(F.lit(False).alias("none"), F.col("name"))
    rows = spark.createDataFrame([(s, int(x)) for s, found in sizes.items() for x in found], "name string, size long")
    targets = spark.createDataFrame([(s, int(x.sum()), float(share[s] * x.sum())) for s, x in sizes.items()], "name string, tokens long, target double")
    found = source_mix.balanced_tilts(rows.select(key.alias("source_key"), "size"), targets.select(key.alias("source_key"), "tokens", "target"), 3)
    found = {r["source_key"]["name"]: r["tilt"] for r in found.collect()}
    for s, x in sizes.items():
        taken = lambda tilt: (x * np.minimum(3, np.exp(np.minimum(tilt * np.sqrt(x), 2)))).sum()
        low, high = -9.0, np.log(3)
        for _ in range(80):
            low, high = (low, (low + high) / 2) if taken((low + high) / 2) > share[s] * x.sum() else ((low + high) / 2, high)
        assert taken(found[s]) == pytest.approx(share[s] * x.sum(), rel=1e-5)
        assert s == "d" or found[s] == pytest.approx(low, abs=1e-5)
    rates = np.exp(found["a"] * np.sqrt(sizes["a"]))
    assert rates.max() > 2 * rates.min()  # each document of a source has a rate of its own


def test_communication_counts_are_hypergeometric():
    for good, bad, taken in [(5, 7, 4), (3, 0, 2), (40, 25, 30), (1, 90, 60)]:
        total = math.comb(good + bad, taken)
        upto = np.cumsum([math.comb(good, k) * math.comb(bad, taken - k) / total for k in range(taken + 1)])
        for uniform in np.linspace(0.0005, 0.9995, 400):
            if np.abs(upto - uniform).min() > 1e-9:
                assert exact_shuffle.hypergeometric(good, bad, taken, uniform) == np.searchsorted(upto, uniform)
    blocks = [10**9 + k for k in range(100)]
    matrix = np.array(exact_shuffle.communication_matrix(blocks, 24, 1))
    assert matrix.min() > 0 and matrix.sum(axis=1).tolist() == blocks and np.ptp(matrix.sum(axis=0)) <= 1
    spread = (matrix[:, 0] - 10**9 / 24).std() / (10**9 * 23 / 24**2) ** 0.5
    assert 0.75 < spread < 1.3


def test_quality_ratio_equals_plain_python(spark, docs, texts):
    good, buckets, prior = set(range(0, 60, 2)), 1 << 10, 50.0
    labels = spark.createDataFrame([(k, 1) for k in good] + [(1, 0), (None, 1)], "doc_id long, quality int")
    grams = [[xxhash.xxh64_intdigest(g, 42) % buckets for g in re.findall(r"[^\x20\x09-\x0D]{1,3}", t or "")] for t in texts]
    raw, target = np.ones(buckets), np.zeros(buckets)
    for k, found in enumerate(grams):
        np.add.at(raw, found, 1)
        np.add.at(target, found, k in good)
    share = raw / raw.sum()
    weights = np.log((target + prior * share) / (target.sum() + prior) / share)
    for r in quality_ratio.judge_quality(docs, labels, -0.5, buckets, prior=prior).collect():
        found = grams[r["doc_id"]]
        score = weights[found].mean() if found else 0.0
        assert r["score"] == pytest.approx(score, abs=1e-9) and r["kept"] == (not r["base_failed"] and score >= -0.5)


def test_quality_ratio_reads_every_character(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels"))
    good = labels.where("quality = 1").select("doc_id")
    # Made up for the test: every second character, or all but a word's last two, becomes a q.
    broken = {1: r"([^\x20\x09-\x0D])([^\x20\x09-\x0D])", 2: r"[^\x20\x09-\x0D](?=[^\x20\x09-\x0D]{2})"}
    held_out = docs.join(good, "doc_id").where("doc_id % 2 = 1")
    spoiled = [held_out.select((-10_000 * k - F.col("doc_id")).alias("doc_id"), F.regexp_replace("text", p, "q$2" if k == 1 else "q").alias("text"))
               for k, p in broken.items()]
    found = quality_ratio.judge_quality(docs.select("doc_id", "text").union(spoiled[0]).union(spoiled[1]), labels.where("doc_id % 2 = 0"))
    kept = {k: [r["kept"] for r in rows] for k, rows in (
        ("good", found.join(held_out, "doc_id").where("not base_failed").select("kept").collect()),
        ("spoiled", found.where("doc_id < 0").select("kept").collect()))}
    assert sum(kept["good"]) >= 0.95 * len(kept["good"]) > 100
    assert sum(kept["spoiled"]) <= 0.01 * len(kept["spoiled"])


def test_quality_counts_equal_brute_force(spark, docs, texts, none):
    labels = spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, quality int")
    for r in quality_ratio.judge_quality(docs, labels).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality_ratio.judge_quality(none, labels).count() == 0


def test_fingerprint_likeness_is_weighted_jaccard():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(200):
        words = [f"{x}".encode() for x in rng.integers(0, 50, 300)]
        cut = int(rng.integers(20, 280))
        a, b = b" ".join(words), b" ".join(words[:cut] + [f"{x}".encode() for x in rng.integers(0, 50, 300 - cut)])
        x, y = (dict(zip(*(v.tolist() for v in weighted_sampling.term_weights(t)), strict=True)) for t in (a, b))
        true = sum(min(x[k], y.get(k, 0)) for k in x) / sum(max(x.get(k, 0), y.get(k, 0)) for k in x | y)
        errors.append(np.mean(weighted_sampling.signature(a) == weighted_sampling.signature(b)) - true)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_edited_texts(docs, texts, none):
    import hashlib

    rows = {r["doc_id"]: r for r in weighted_sampling.fingerprints_beside_edits(docs).collect()}
    for k, text in enumerate(texts):
        own, after = text or "", texts[k - 1] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[k]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[k]["n_chars"] == len(own)
    assert rows[61]["near_next"] == 1 and rows[61]["fingerprint"] == rows[0]["fingerprint"]
    assert weighted_sampling.fingerprints_beside_edits(none).count() == 0


def test_languages_of_held_out_texts(spark, none):
    syllables = {"aa": "ka to mi re", "bb": "scht ung ver lich", "cc": "ção nho ões lha"}
    rng = random.Random(2)
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(30))
    rows = [(k, make(lang), lang, None, None, None) for k, lang in enumerate(rng.choices(list(syllables), k=120))]
    docs = spark.createDataFrame([*rows, (500, None, "aa", None, None, None), (501, "12 34 ...", "aa", None, None, None)], SCHEMA)
    tagger = language_gru.fit_languages(docs.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in language_gru.predict_languages(docs, tagger).where("doc_id % 2 = 1 or doc_id >= 500").collect()}
    assert found[500]["lang_pred"] == found[501]["lang_pred"] == "und"
    assert np.mean([r["lang_pred"] == r["lang"] for k, r in found.items() if k < 500]) > 0.95
    assert language_gru.predict_languages(docs, language_gru.fit_languages(none)).where("lang_pred <> 'und'").count() == 0


def test_main_text_of_held_out_pages():
    field, right, total = main_text.trained_field(), 0, 0
    for page, labels in training_pages.labelled_pages(150, seed=99):
        blocks = html_blocks.blocks(page)
        right += sum(labels[b.text] == keep for b, keep in zip(blocks, field.inside(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.97


def test_odd_pages(spark):
    page = ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four <b>five.<script>'</p>'</script>"
            "</article><footer>&copy; me</footer>")
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<< a > b <p class='x"), (5, "u", "<!-- only")]
    found = {r["page_id"]: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1]["text"] == "A & B\nOne two three\nFour five." and found[1]["n_chars"] == len(found[1]["text"])
    assert [found[k]["text"] for k in (2, 3, 5)] == [""] * 3


def test_icons_and_formulas_beside_text():
    page = ("<p><svg class='icon' viewBox='0 0 9 9'/>After the icon<p>Let <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn>"
            "<annotation encoding='application/x-tex'>x = 2</annotation></semantics></math> be.<math/><p><svg><text>drawn</text></svg>Last")
    assert [b.text for b in html_blocks.blocks(page)] == ["After the icon", "Let x=2 be.", "Last"]
