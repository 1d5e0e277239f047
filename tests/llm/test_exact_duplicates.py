"""Exact duplicates against grouping in plain Python, over rows made up here."""

import hashlib
from collections import defaultdict

import pytest

from delaylake.llm.exact_duplicates import find_exact_duplicates

SCHEMA = "doc_id long, text string, digest string, run int"
TEXTS = ["One text", "one TEXT", "ÜBER Ä", "über ä", "ÜBER ä", None, "", " ", "one text\n", "x" * 100_000, "X" * 100_000]


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_equals_grouping(spark, keep):
    rows = [(k * 37 % 101, t, "clash", 1) for k, t in enumerate(TEXTS * 3 + ["the same"] * 60)]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lowered(text)].append(i)
    stays = max if keep == "largest" else min
    expected = sorted((i, stays(ids), len(ids), i == stays(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    found = find_exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(7), keep, merge=4)
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_and_missing_ids_leave_one_row(spark):
    rows = [(5, "a", "", 0), (5, "a", "", 0), (None, "a", "", 0), (None, "b", "", 0), (None, "B", "", 0)]
    found = find_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["text_sha256"][:2], r["keep_id"] or 0, r["group_size"], r["kept"]) for r in found) == [
        ("3e", 0, 2, False), ("3e", 0, 2, True), ("ca", 5, 3, False), ("ca", 5, 3, False), ("ca", 5, 3, True)]


def test_empty_table_and_unknown_choice(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_exact_duplicates(none).count() == 0
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(none, "first")
