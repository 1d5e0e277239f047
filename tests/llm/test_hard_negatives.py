"""Hard negatives against scoring every pair, over vectors made up here."""

import numpy as np
from pyspark.sql import functions as F

from delaylake.llm import hard_negatives
from delaylake.llm.hard_negatives import PackedTree, mine_hard_negatives, tile_order

SCHEMA = "vec_id long, label int, embedding array<float>, chunk string"


def expected_rows(rows, is_anchor, k=5, share=80):
    """Every anchor against every row, with whole-number scores."""
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, label, vector in rows:
        if is_anchor(i):
            ranked = sorted((-score(vector, v), j, other) for j, other, v in rows if j != i)
            for high, j, _ in [r for r in ranked if r[2] == label][:k]:
                fits = [(-s, n) for s, n, other in ranked if other != label and share * -high <= -100 * s <= -100 * high][:k]
                found += [(i, j, rank, n, -high, s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(found)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 5))
    rows = [(k, int(draw.integers(3)), (centres[k % 6] + draw.normal(size=5) * 0.2).tolist()) for k in range(600)]
    rows += [(600 + k, k % 3, centres[0].tolist()) for k in range(200)]  # copies of one vector
    odd = [(900, None, [1.0] * 5), (1000, 1, None), (1100, 1, [1.0, None, 0.0, 0.0, 0.0]), (1200, 1, [float("nan")] * 5),
           (1300, 1, [float("inf")] * 5), (None, 1, [9.0] * 5)]
    items = spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA).repartition(3)
    found = mine_hard_negatives(items, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected_rows(rows, lambda i: i % 50 == 0)


def test_without_items_or_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).count() == 0
    one = spark.createDataFrame([(1, 1, [0.5], ""), (2, 2, [], "")], SCHEMA)
    assert mine_hard_negatives(one, F.lit(False)).count() == 0
    assert mine_hard_negatives(one, F.lit(True)).count() == 0


def test_tree_opens_few_leaves():
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * draw.normal(size=(4096, 2)))
    vectors = vectors[tile_order(vectors)]
    looked = []

    def allowed(who, rows):
        looked.append(rows.start)
        return np.ones((len(who), len(range(*rows.indices(len(vectors))))), bool)

    scores, _ = PackedTree(vectors).search(vectors[:1], np.arange(len(vectors)), allowed, np.array([-np.inf]), np.array([np.inf]), 5)
    assert scores[0].tolist() == sorted(vectors @ vectors[0], reverse=True)[:5]
    assert len(looked) <= 4096 // 64 // 4
