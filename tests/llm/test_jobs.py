"""Digests and counts of the corpus jobs against plain-Python readings of the same tables."""

import hashlib
import math
import random
from collections import Counter
from zlib import crc32

from emporium.llm import jobs
from tests.llm.rows import DOCUMENTS, SPACE, ascii_lower, odd_documents, prose
from tests.llm.test_substrings import expected as without_repeats


def stored(spark, tmp_path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def documents(rng):
    shared = [prose(rng, 30) for _ in range(5)]
    texts = ["\n".join([rng.choice(shared), prose(rng, rng.randrange(40)), "  Menu \t"]) for _ in range(40)]
    return odd_documents(rng) + [(100 + i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]


sha256 = lambda data: hashlib.sha256(data).hexdigest()


def test_repeated_strings_removed(spark, tmp_path):
    rows = documents(random.Random(1))
    got = Counter(map(tuple, jobs.repeated_strings_removed(spark, stored(spark, tmp_path, documents=(rows, DOCUMENTS))).collect()))
    want = Counter()
    for (doc, size, kept, spans), times in without_repeats(rows, 50).items():
        want[doc, size, sum(n for _, n in spans), len(spans), sha256(kept)] += times
    assert got == want


def test_common_lines_removed(spark, tmp_path):
    rows = documents(random.Random(2))
    got = Counter(map(tuple, jobs.common_lines_removed(spark, stored(spark, tmp_path, documents=(rows, DOCUMENTS))).collect()))
    key = lambda line: ascii_lower(line.strip(SPACE))
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    want = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(holders[key(line)]) < 10]
        want[doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode())] += 1
    assert got == want


def test_conversations_without_turns_are_returned(spark):
    turn = "conv_id long, turn long, role string, text string"
    every = spark.createDataFrame([(1,), (1,), (2,)], "conv_id long")
    turns = spark.createDataFrame([(1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello.")], turn)  # made up for the test
    rows = {r["conv_id"]: r for r in jobs.repaired_conversations(every, turns).collect()}
    assert (rows[1]["cost"], rows[1]["audit"], rows[1]["repaired_sha256"]) == (0, "KK", sha256(b"user:Hello?\nassistant:Hello."))
    assert (rows[2]["gaps"], rows[2]["cost"], rows[2]["audit"], rows[2]["repaired_sha256"]) == (0, 0, "", sha256(b""))


def test_text_probabilities_by_single_words(spark, tmp_path):
    rows = documents(random.Random(3))
    got = Counter((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in jobs.text_probabilities(spark, stored(spark, tmp_path, documents=(rows, DOCUMENTS))).collect())
    tokens = lambda text: [w for w in ascii_lower(text or "").translate({ord(c): " " for c in SPACE}).split(" ") if w] + [None]
    held = lambda doc: doc is not None and crc32(str(doc).encode()) % 7 == 2
    counts = Counter(w for doc, text, *_ in rows if not held(doc) for w in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for doc, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        want[doc, held(doc), len(own), sum(counts[w] > 0 for w in own), total, round(base, 6)] += 1
    assert got == want
