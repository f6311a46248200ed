import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emporium.llm import substrings, text_bytes
from tests.llm.rows import DOCUMENTS, odd_documents, prose


def expected(rows, window):
    rank = lambda doc: (doc is None, doc or 0)
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    first = {}
    for doc, text in texts:
        for s in range(len(text) - window + 1):
            string = text[s : s + window]
            first[string] = min(first.get(string, rank(doc)), rank(doc))
    result = Counter()
    for doc, text in texts:
        gone = np.zeros(len(text), bool)
        for s in range(len(text) - window + 1):
            if first[text[s : s + window]] < rank(doc):
                gone[s : s + window] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
        result[doc, len(text), bytes(np.frombuffer(text, np.uint8)[~gone]), tuple((int(a), int(b - a)) for a, b in edges)] += 1
    return result


def outcome(docs, window=50):
    return Counter(
        (r["doc_id"], r["n_bytes"], bytes(r["kept"]), tuple((s["start"], s["size"]) for s in r["spans"]))
        for r in substrings.remove_repeats(docs, window).collect()
    )


def shared_texts(rng):
    """Texts of passages that others hold too, some cut, edited, repeated or run together."""
    passages = [prose(rng, 40).encode() for _ in range(8)] + [b"ab" * 400, b"=" * 300, b"\n" * 49, b"\n" * 51]
    rows = []
    for doc in range(70):
        parts = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages)
            low = rng.choice([0, rng.randrange(len(part))])
            part = part[low : low + rng.choice([49, 50, 51, 120, 9999])]
            if rng.random() < 0.3 and part:
                at = rng.randrange(len(part))
                part = part[:at] + b"#" + part[at + 1 :]
            parts += [part, prose(rng, rng.randrange(12)).encode()]
        rows.append((rng.randrange(60), b"".join(parts).decode("utf-8", "replace"), "en", "a", 0))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_go_as_in_a_plain_comparison(spark, seed):
    rng = random.Random(seed)
    rows = shared_texts(rng) + odd_documents(rng)
    assert outcome(spark.createDataFrame(rows, DOCUMENTS).repartition(5)) == expected(rows, 50)


def test_texts_longer_than_a_slice(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_SLICE", 97)
    rng = random.Random(3)
    rows = [row[:2] for row in shared_texts(rng)]

    # Every window lies in one run, and equal windows have equal keys, wherever a slice ends.
    keys = {}
    for _, text in rows:
        raw, seen = text.encode(), 0
        for texts in text_bytes.pieces(pa.array([text])):
            for of, key, _, start, size in substrings.runs(texts, 50):
                for k, s, n in zip(key.tolist(), start.tolist(), size.tolist()):
                    for at in range(s, s + n - 49):
                        assert keys.setdefault(raw[at : at + 50], k) == k
                        seen += 1
        assert seen == max(0, len(raw) - 49)


def test_text_that_repeats_itself_makes_only_short_strings():
    rng = random.Random(5)
    texts = [b"ab" * 900, b"=" * 700, prose(rng, 900).encode(), b"one two three " * 90 + b"four " + b"one two three " * 90]
    for piece in text_bytes.pieces(pa.array(texts, pa.binary())):
        for of, key, _, start, size in substrings.runs(piece, 50):
            assert size.max() <= 2 * 50 - substrings.ANCHOR
            assert set(of.tolist()) == set(range(len(texts)))


def test_interval_scan_finds_the_longest_prefix_of_a_smaller_document():
    rng = random.Random(4)
    for _ in range(200):
        rows = [(bytes(rng.choice(b"ab") for _ in range(rng.randrange(1, 9))), rng.randrange(4)) for _ in range(rng.randrange(1, 14))]
        rows.sort(key=lambda r: r[0])
        common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        want = [max([n for t, e in rows if e < d and (n := common(s, t)) >= 2], default=0) for s, d in rows]
        assert substrings.repeat_lengths([s for s, _ in rows], [d for _, d in rows], 2) == want


def test_a_hot_passage_in_every_document(spark):
    passage = "the same passage of well over fifty bytes that all documents share, word for word. "
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.sha1(F.col("id").cast("string")), F.lit(passage)).alias("text"))
    removed = {r["doc_id"]: sum(s["size"] for s in r["spans"]) for r in substrings.remove_repeats(docs.repartition(7)).collect()}
    assert removed[0] == 0
    assert all(len(passage) <= removed[doc] <= len(passage) + 3 for doc in range(1, 400))


def test_empty_table(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], DOCUMENTS)).collect() == []
