import math
import random
from fractions import Fraction

import numpy as np
import pytest

from emporium.llm import jobs, polynomial, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def plain_polynomial(matrix):
    """det(xI - matrix) by Faddeev and LeVerrier's recursion over fractions, constant first."""
    n = len(matrix)
    power, found = [[Fraction(0)] * n for _ in range(n)], [Fraction(1)]
    for k in range(1, n + 1):
        power = [[sum(matrix[i][m] * power[m][j] for m in range(n)) + (found[-1] if i == j else 0) for j in range(n)] for i in range(n)]
        found.append(-sum(matrix[i][m] * power[m][i] for i in range(n) for m in range(n)) / k)
    return [int(c) for c in reversed(found)]


@pytest.mark.parametrize("rank", [0, 2, 6])
def test_polynomial_equals_recursion(spark, rank):
    rng = np.random.default_rng(rank)
    half = rng.integers(-900, 900, size=(6, rank)).astype(object)
    matrix = (half @ half.T).tolist() if rank else [[0] * 6] * 6
    assert polynomial.characteristic_polynomial(spark, matrix) == plain_polynomial(matrix)


def test_equal_roots_have_their_own_vectors():
    matrix = np.diag([7, 2, 7, 0, 7]).tolist()
    roots = polynomial.largest_roots(plain_polynomial(matrix), 4)
    assert [(r.count, r.low / 2**r.bits) for r in roots] == [(3, pytest.approx(7)), (1, pytest.approx(2))]
    vectors = np.array([v for r in roots for v in polynomial.null_vectors(matrix, r)])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-14)


def rows_of(rng, far):
    hidden = rng.normal(size=(300, 3)) * [3, 2, 1]
    vectors = hidden @ rng.normal(size=(3, 10)) + rng.normal(size=(300, 10)) * 0.1 + far
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    return rows + [(5, rows[5][1], 1), (None, rows[6][1], None), (900, None, 0), (901, [None] * 10, 0), (902, [math.nan] * 10, 0), (903, [math.inf] * 10, 0), (904, [1.0], 0), (905, [], 0)]


@pytest.mark.parametrize("far", [0, 3e6])
def test_whitens(spark, tmp_path, far):
    rows = rows_of(np.random.default_rng(3), far)
    spark.createDataFrame(rows, EMBEDDINGS).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    sound = [(i, [math.floor(1024 * float(np.float32(x))) + 100_000 for x in v]) for i, v, _ in rows[:302]]
    n, sums = len(sound), [sum(v[d] for _, v in sound) for d in range(10)]
    centred = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(v, sums)] for _, v in sound])
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == n * 8 and {r["n"] for r in got} == {n}
    assert max(r["identity_error"] for r in got) < 1e-9
    by_id = {i: (v, c) for (i, v), c in zip(sound, centred)}
    signs = {}
    for r in got:
        x, c = by_id[r["vec_id"]]
        k = r["component"]
        want = c @ vectors[:, -k] / math.sqrt(values[-k])
        if abs(want) > 0.1:
            sign = signs.setdefault(k, 1 if want * r["whitened"] > 0 else -1)
            assert r["whitened"] * sign == pytest.approx(want, rel=1e-6)
        assert r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)


def test_vectors_without_spread(spark, tmp_path):
    for name, rows in {"one": [(1, [1.0, 2.0], 0)], "none": [], "line": [(i, [float(i), 1.0], 0) for i in range(5)]}.items():
        spark.createDataFrame(rows, EMBEDDINGS).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        got = jobs.whitened_embeddings(spark, str(tmp_path / name)).collect()
        assert {(r["component"], r["explained"]) for r in got} == ({(1, 1.0)} if name == "line" else set())


def test_great_numbers_stay_exact():
    rng = random.Random(1)
    rows = [[rng.randrange(-(1 << 40), 1 << 40) for _ in range(3)] for _ in range(50)]
    exact = [[sum(r[i] * r[j] for r in rows) for j in range(3)] for i in range(3)]
    assert whitening._products(np.array(rows)).tolist() == exact
