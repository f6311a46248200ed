import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import quality, text_bytes
from tests.llm.rows import DOCUMENTS, SPACE, odd_documents, prose, words

LABELS = "doc_id long, quality int, toxic int"


def plain_statistics(text):
    raw, found = (text or "").encode(), [w.encode() for w in words(text)]
    n, size = max(len(found), 1), max(len(raw), 1)
    shares = [sum(b in members for b in raw) / size for members in quality.CLASSES.values()]
    distinct = np.log1p(len(set(found))) - 0.8 * np.log1p(len(found))
    return [
        *np.sqrt(shares),
        np.log1p(len(found)),
        np.log1p(sum(map(len, found)) / n),
        np.sqrt(sum(len(w) > 20 for w in found) / n),
        np.sqrt(sum(a == b for a, b in zip(found, found[1:])) / n),
        distinct,
        np.sqrt(sum(w[-1] in quality.CLASSES["symbol"] for w in found) / n),
    ]


@pytest.mark.parametrize("limit", [1, 300, 1 << 22])
def test_statistics(limit):
    rng = random.Random(1)
    texts = [r[1] for r in odd_documents(rng)] + ["a", " a", "a ", "b!! b!! b!!", f"x{SPACE}x", "tail"]
    got = np.concatenate([quality.statistics(t) for t in text_bytes.pieces(pa.array(texts), limit)])
    assert np.allclose(got, [plain_statistics(t) for t in texts])


def junk(rng, text):
    return rng.choice([lambda: " ".join(w.upper() + "!!" for w in text.split()), lambda: (text.split()[0] + " ") * 80, lambda: text.replace(" ", "%%% ")])()


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows, labels = odd_documents(rng), [(None, 1, 0), (2, None, 0), (10, 1, 0), (10, 1, 0)]
    for i in range(10, 900):
        good = rng.random() < 0.8
        text = prose(rng, rng.randrange(20, 200))
        rows.append((i, text if good else junk(rng, text), "en", "a", 0))
        labels.append((i, int(good), 0))
    docs, known = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)
    features = quality.with_statistics(docs)
    model = quality.fit_on_labels(features, known)
    scored = features.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("features")).alias("score"))
    truth = {d: q for d, q, _ in labels}
    tested = [(r["score"] >= quality.GOOD) == truth[r["doc_id"]] for r in scored.collect() if r["held_out"] and r["doc_id"] and r["doc_id"] >= 10]
    assert len(tested) > 150 and np.mean(tested) > 0.97
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert scored.count() == len(rows)
    named = docs.selectExpr("*", "'x' AS score", "1 AS features")
    kept = quality.keep_good(named, model)
    assert kept.columns == named.columns
    assert kept.count() == scored.where(F.col("score") >= quality.GOOD).count()


def test_density_difference_matches_the_formula(spark):
    rng = np.random.default_rng(3)
    d = len(quality.FEATURES)
    x = {k: rng.normal(k, 1 + k, (300 + 100 * k, d)) for k in (0, 1)}
    rows = [(row.tolist(), k) for k in x for row in x[k]]
    model = quality.fit(spark.createDataFrame(rows, "features array<double>, quality int"), shrink=0.2, floor=0.01)
    covariance = {k: np.cov(x[k].T, bias=True) for k in x}
    pooled = (300 * covariance[0] + 400 * covariance[1]) / 700
    at, log = rng.normal(0.5, 1, d), {}
    for k in x:
        c = 0.8 * covariance[k] + 0.2 * pooled + 0.01 * np.eye(d)
        gap = at - x[k].mean(axis=0)
        log[k] = np.log(len(x[k])) - 0.5 * (np.linalg.slogdet(c)[1] + gap @ np.linalg.solve(c, gap))
    assert model.score(at[None])[0] == pytest.approx(1 / (1 + np.exp(log[0] - log[1])))


@pytest.mark.parametrize("labels,score", [([], 0.5), ([(1, 1, 0)], 1.0), ([(1, 0, 0)], 0.0)])
def test_without_labels_of_both_kinds(spark, labels, score):
    docs = spark.createDataFrame([(1, "text", None, None, None)], DOCUMENTS)
    features = quality.with_statistics(docs)
    model = quality.fit_on_labels(features, spark.createDataFrame(labels, LABELS))
    assert [r[0] for r in features.select(quality.score(model, F.col("features"))).collect()] == [score]
    assert quality.with_statistics(docs.limit(0)).collect() == []
