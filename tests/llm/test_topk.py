import math
import random

import numpy as np
import pytest

from emporium.llm import topk

VECTORS = "vec_id long, embedding array<float>"


def expected(rows, wanted, k):
    sound = [
        (i, [math.floor(1024 * float(np.float32(x))) for x in v])
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    result = []
    for query, q in {(i, tuple(v)) for i, v in sound if wanted(i)}:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in sound if i != query and len(v) == len(q))
        result += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("block,leaf", [(1 << 15, 256), (60, 4)])
def test_equals_brute_force(spark, monkeypatch, block, leaf):
    for name, value in (("BLOCK", block), ("QUERY_BLOCK", 20), ("LEAF", leaf)):
        monkeypatch.setattr(topk, name, value)
    rng = random.Random(block)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, centres[0]) for i in range(90)] + [(2000, centres[0])] * 2
    rows += [(3000, None), (3001, [None] * 6), (3002, [math.nan] * 6), (3003, [math.inf] * 6), (None, centres[1]), (3004, []), (3010, [1.0, 2.0])]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, VECTORS))
    got = topk.top_matches(vectors.where("vec_id % 10 = 0"), vectors, k=7).collect()
    assert sorted(map(tuple, got)) == expected(rows, lambda i: i % 10 == 0, 7)


def test_few_candidates_and_none(spark):
    vectors = topk.whole_vectors(spark.createDataFrame([(0, [1.0]), (1, [-1.0]), (2, [0.5])], VECTORS))
    assert [tuple(r) for r in topk.top_matches(vectors.where("vec_id = 0"), vectors).orderBy("rank").collect()] == [(0, 1, 2, 524288), (0, 2, 1, -1048576)]
    assert topk.top_matches(vectors.limit(0), vectors).collect() == []
    assert topk.top_matches(vectors.limit(0), vectors.limit(0)).collect() == []


def test_tree_nodes_hold_their_vectors():
    vectors = np.random.default_rng(1).normal(size=(3000, 5))
    order, root = topk.cover_tree(vectors)
    nodes = [root]
    assert sorted(order) == list(range(3000))
    for node in nodes:
        own = vectors[order[node.low : node.high]]
        assert (np.linalg.norm(own - node.centre, axis=1) <= node.radius + 1e-9).all()
        nodes += node.children
    assert max(n.high - n.low for n in nodes if not n.children) <= topk.LEAF
