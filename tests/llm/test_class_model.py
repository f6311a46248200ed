import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import class_model
from tests.llm.rows import DOCUMENTS, ascii_lower, odd_documents, prose, words


def tokens(text):
    return [*words(ascii_lower(text or "")), None]


@pytest.mark.parametrize("chunk", [300, 1 << 24])
def test_counts_equal_plain_ones(spark, monkeypatch, chunk):
    monkeypatch.setattr(class_model, "CHUNK", chunk)
    monkeypatch.setattr(class_model, "SLICE", 64)
    rng = random.Random(1)
    rows = odd_documents(rng) + [(i, prose(rng, 50, 300), "en", "a", 0) for i in range(10, 40)]
    held_out = lambda i: i is not None and i % 3 == 0
    got = class_model.score(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") % 3 == 0).collect()
    train = Counter(t for i, text, *_ in rows if not held_out(i) for t in tokens(text))
    total = sum(train.values())
    want = Counter()
    for i, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((train[t] + 1) / (total + len(train) + 1)) for t in own)
        want[i, held_out(i), len(own), sum(t in train for t in own), total, round(base, 6)] += 1
    assert Counter((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == want
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)


def test_finds_classes_and_predicts_held_out_texts(spark):
    rng = random.Random(2)
    kinds = [[f"{k}{n}" for n in range(60)] for k in "abc"]  # invented words of three kinds that take turns
    rows = [(i, " ".join(rng.choice(kinds[k % 3]) for k in range(rng.randrange(3), 90)), "en", "a", 0) for i in range(300)]
    got = class_model.score(spark.createDataFrame(rows, DOCUMENTS), F.col("doc_id") % 5 == 0).where("held_out").collect()
    per_token = lambda name: sum(r[name] for r in got) / sum(r["n_tokens"] for r in got)
    assert per_token("base_score") < -2.2
    assert per_token("score") > -1.95  # 60 words to choose from: -1.78


def test_chances_add_up_to_one():
    table = np.array([[5.0, 0, 1], [0, 0, 0], [2, 7, 0]])
    assert np.allclose((10 ** class_model._smoothed(table)).sum(axis=1), 1)


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, "a b", "en", "a", 3), (2, None, None, None, None)], DOCUMENTS)
    got = {r["doc_id"]: r for r in class_model.score(rows, F.lit(True)).collect()}
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in (got[1], got[2])] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert math.isfinite(got[1]["score"])
    assert class_model.score(rows.limit(0), F.lit(False)).collect() == []
