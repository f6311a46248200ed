import random
from collections import Counter, defaultdict

import pytest

from emporium.llm import mixing
from tests.llm.rows import DOCUMENTS, odd_documents, prose, words


def filled_targets(sizes, weights, most):
    """Share by weight and share what is over the caps again, until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in order}
        over = {s for s in order if s not in capped and target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    shares = {"a": 10, "b": 200, "c": 60, "a10": 90, "é": 30, "Z": 5, None: 40}
    rows = [(i, prose(rng, rng.randrange(1, 60)), "en", s, 0) for i, s in enumerate(s for s, n in shares.items() for _ in range(n))]
    rows += odd_documents(rng)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing.mix(docs).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(words(text))
        longest[source] = max(longest[source], len(words(text)))
    target = filled_targets(sizes, (5, 2, 1), 3)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["size"] * r["copies"]
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((d, len(words(t))) for d, t, *_ in rows)
    for source in sizes:
        assert abs(taken[source] - target[source]) <= longest[source] / 2 + 1e-6


def test_reruns_and_row_order_do_not_matter(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 20), "en", "abc"[i % 3], 0) for i in range(90)]
    outcome = lambda rows, n: sorted(map(tuple, mixing.mix(spark.createDataFrame(rows, DOCUMENTS).repartition(n)).drop("finish").collect()))
    assert outcome(rows, 2) == outcome(rows[::-1], 5)


def test_mixed_documents_are_the_planned_copies(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 30), "en", "abcd"[i % 4], i) for i in range(80)] + odd_documents(rng)
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS finish", "1 AS size")
    planned = defaultdict(int)
    for r in mixing.mix(docs).collect():
        planned[r["doc_id"], r["size"], r["source"]] += r["copies"]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = Counter((r["doc_id"], len(words(r["text"])), r["source"]) for r in mixed.collect())
    assert got == Counter({k: n for k, n in planned.items() if n})


def test_tables_without_words(spark):
    assert mixing.mix(spark.createDataFrame([], DOCUMENTS)).collect() == []
    blank = spark.createDataFrame([(1, None, None, "a", None), (2, "", None, None, None)], DOCUMENTS)
    assert {r["copies"] for r in mixing.mix(blank).collect()} == {0}
