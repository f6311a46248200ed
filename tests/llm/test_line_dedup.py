import random
from collections import Counter, defaultdict

import pytest

from emporium.llm import line_dedup
from tests.llm.rows import DOCUMENTS, SPACE, ascii_lower, odd_documents


def expected(rows, min_docs, min_chars):
    key = lambda line: ascii_lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    common = {k for k, docs in holders.items() if len(k) >= min_chars and len(docs) >= min_docs}
    result = Counter()
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if key(line) not in common]
        result[doc, len(lines), len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept)] += 1
    return result


@pytest.mark.parametrize("min_chars", [0, 1, 6])
def test_common_lines_go_from_every_document(spark, min_chars):
    rng = random.Random(min_chars)
    menu = ["Home | About", "\tHOME | about ", "É", "é", "", "  ", "Read more", "x"]
    rows = [(i, "\n".join(rng.choice([*menu, f"line {rng.randrange(60)}"]) for _ in range(rng.randrange(90))), "en", "a", 0) for i in range(40)]
    rows += odd_documents(rng)
    got = line_dedup.drop_common_lines(spark.createDataFrame(rows, DOCUMENTS), min_docs=4, min_chars=min_chars)
    assert Counter((r["row"]["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()) == expected(rows, 4, min_chars)


def test_a_line_repeated_in_one_document_is_not_common(spark):
    docs = spark.createDataFrame([(1, "same\n" * 20 + "end"), (2, "same")], "doc_id long, text string")
    assert {r["n_dropped"] for r in line_dedup.drop_common_lines(docs, min_docs=3).collect()} == {0}


def test_bitmaps_mark_kept_lines(spark):
    text = "\n".join("menu" if i in (0, 70) else f"own {i}" for i in range(130))
    docs = spark.createDataFrame([(1, text), (2, "menu")], "doc_id long, text string")
    keep = {r["doc_id"]: r["keep"] for r in line_dedup.keep_bitmaps(docs, min_docs=2).collect()}
    assert keep == {1: {0: ~1, 1: ~(1 << 6)}, 2: {0: ~1}}


def test_other_columns_stay_and_the_length_follows_the_text(spark):
    docs = spark.createDataFrame([(i, "menu\nown", 8, "k", i) for i in range(3)], "doc_id long, text string, n_chars long, keep string, lines long")
    got = line_dedup.without_common_lines(docs, min_docs=3)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(i, "own" if i < 0 else "", 0, "k", i) for i in range(3)}


def test_empty_table(spark):
    assert line_dedup.drop_common_lines(spark.createDataFrame([], DOCUMENTS)).collect() == []
