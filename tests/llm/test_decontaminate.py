import random

import numpy as np
import pyarrow as pa

from emporium.llm import decontaminate
from tests.llm.rows import DOCUMENTS, odd_documents, prose

ITEMS = "item_id long, text string"


def edited(rng, text, share):
    """The text with a share of its words changed, dropped or doubled."""
    out = []
    for word in text.split():
        change = rng.random() < share
        out += rng.choice([["other"], [], [word, "more"]]) if change else [word]
    return " ".join(out)


def plain_alignment(item, passage):
    best, above = 0.0, [0.0] * (len(passage) + 1)
    for a in item:
        here = [0.0]
        for j, b in enumerate(passage):
            here.append(max(0, above[j] + (1 if a == b else -0.5), above[j + 1] - 0.5, here[j] - 0.5))
        best, above = max(best, *here), here
    return best / len(item)


def test_alignment_equals_the_plain_recurrence():
    rng = random.Random(1)
    pairs = [([rng.randrange(5) for _ in range(rng.randrange(1, 12))], [rng.randrange(5) for _ in range(rng.randrange(1, 20))]) for _ in range(60)]
    got = decontaminate.align(*([np.array(p[side], np.uint64) * np.uint64(2) for p in pairs] for side in (0, 1)))
    assert np.allclose(got, [plain_alignment(*p) for p in pairs])


def test_copies_edited_copies_and_clean_texts(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randrange(25, 60))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "too short"), (3, items[3][1]), (None, prose(rng, 30))]
    rows, want = odd_documents(rng), set()
    for i in range(90):
        item, text = items[i % 30]
        share = (0, 0.1, 0.2)[i // 30]
        text = edited(rng, text, share) if share else text.upper().replace(" ", "  ")
        rows.append((1000 + i, prose(rng, rng.randrange(200)) + "\n" + text + ", " + prose(rng, 50), "en", "a", 0))
        want.add((1000 + i, item))
    rows.append((2000, items[-1][1], "en", "a", 0))
    rows += [(3000 + i, prose(rng, 300), "en", "a", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 AS matches")
    benchmark = spark.createDataFrame(items, ITEMS)
    found = decontaminate.with_benchmark_matches(docs.drop("matches"), benchmark).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == want | {(2000, None)}
    assert all(m["score"] > 0.95 for r in found if r["doc_id"] and 1000 <= r["doc_id"] < 1030 for m in r["matches"])
    kept = decontaminate.keep_clean(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(rows) - 91


def test_common_phrases_of_short_items_are_no_leak(spark):
    rng = random.Random(6)
    items = [
        (1, "What is the capital of Peru?"),
        (2, "One of the most important rivers of Africa is the Nile."),
        (3, "Who was the first president?"),
        (4, "Which of these animals can live both in water and on land?"),
        (5, "At the end of the day."),
    ]
    phrases = ["that this is the capital of industry and of trade", "one of the most important days of my life", "he was the first of them", "some of these animals can live in houses", "and at the end of the year", "the most of the time it is in the end"]
    clean = [prose(rng, 30) + " " + phrase + " " + prose(rng, 30) for phrase in phrases for _ in range(40)]
    # Made up for the test: the items whole, or with a word left out or added that changes little.
    leaks = {1: "what is capital of peru", 2: "one of the most important rivers in Africa is the Nile", 3: "Who was the first president", 4: "Which of these animals can live in water and on land?", 5: "at the end of the day"}
    rows = [(i, prose(rng, 20) + " " + text + " " + prose(rng, 20), "en", "a", 0) for i, text in leaks.items()]
    rows += [(100 + i, text, "en", "a", 0) for i, text in enumerate(clean)]
    found = decontaminate.with_benchmark_matches(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == {(i, i) for i in leaks}


def test_passages_of_long_items(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 300)) for i in range(8)]
    rows = []
    for i, text in items:
        begin, length = rng.randrange(170), (120, 31)[i % 2]
        rows.append((i, prose(rng, 100) + " " + " ".join(text.split()[begin : begin + length]) + " " + prose(rng, 100), "en", "a", 0))
    # Words that all documents have: the passage of the last item is what its seeds would leave out.
    common = prose(rng, 31)
    items.append((8, prose(rng, 150) + " " + common + " " + prose(rng, 150)))
    rows += [(100 + i, " ".join(rng.sample(common.split(), 31)), "en", "a", 0) for i in range(50)]
    rows.append((8, common, "en", "a", 0))
    found = decontaminate.with_benchmark_matches(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == {(i, i) for i in range(9)}


def test_scripts_without_spaces_and_punctuation_beyond_ascii(spark):
    rng = random.Random(5)
    items = [
        (1, "世界上最高的山峰是哪一座？"),
        (2, "日本で一番長い川は何ですか。"),
        (3, "ประเทศไทยมีกี่จังหวัด"),
        (4, "Who wrote “Red—Green”?"),
        (5, "水的沸点"),
    ]
    alphabets = {1: (0x4E00, 0x5600), 2: (0x3041, 0x3090), 3: (0xE01, 0xE2F), 5: (0x4E00, 0x5600)}
    letters = lambda i, count: "".join(chr(rng.randrange(*alphabets[i])) for _ in range(count)) if i in alphabets else prose(rng, count)
    texts = {1: items[0][1], 2: items[1][1][:-1], 3: items[2][1], 4: ' who wrote "red - green" ', 5: items[4][1]}
    rows = [(i, letters(i, 80) + text + letters(i, 80), "xx", "a", 0) for i, text in texts.items()]
    rows += [(100 + i, letters(i % 3 + 1, 400), "xx", "a", 0) for i in range(60)]
    found = decontaminate.with_benchmark_matches(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == {(i, i) for i in texts}


def test_a_large_benchmark_is_read_in_blocks(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, prose(rng, 30)) for i in range(20)]
    docs = spark.createDataFrame([(i, text, "en", "a", 0) for i, text in items], DOCUMENTS)
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1500)
    found = decontaminate.with_benchmark_matches(docs, spark.createDataFrame(items, ITEMS)).collect()
    assert {(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]} == {(i, i) for i, _ in items}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text of five words", None, None, None)], DOCUMENTS), spark.createDataFrame([], ITEMS)
    assert [r["matches"] for r in decontaminate.with_benchmark_matches(docs, items).collect()] == [[]]
    assert decontaminate.with_benchmark_matches(docs.limit(0), items).collect() == []


def test_ngrams_of_common_words_are_no_seeds():
    items = decontaminate.Items.read(pa.table({"item_id": [1], "text": ["a b c d e f"]}), 3)
    vocabulary = np.unique(items.word)
    counts = np.where(np.isin(vocabulary, items.word[:3]), 1000, 1)
    assert sorted(items.rare(vocabulary, counts, 3).at.tolist()) == [1, 2, 3]
