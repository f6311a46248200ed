import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from emporium.llm import simhash
from emporium.llm.components import connected_components
from tests.llm.rows import DOCUMENTS, ascii_lower, odd_documents, prose, words


def plain_fingerprint(text, n):
    found = words(ascii_lower(text or ""))
    shingles = [" ".join(found[i : i + n]) for i in range(max(1, len(found) - n + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, links):
    """Smallest value of each value's component."""
    root = {v: v for v in values}
    for _ in values:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two three four", "ONE  two\tthree\nfour five É é", "x " * 40000])
def test_fingerprint(text):
    assert simhash.fingerprint((text or "").encode(), 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("max_bits", [1, 2, 3, 4])
@pytest.mark.parametrize("limit", [1 << 22, 5000])
def test_links_connect_all_near_fingerprints(spark, max_bits, limit, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_VARIANTS", limit)
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for _ in range(170):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            value ^= 1 << bit
        values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    distance = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    near = [(a, b) for a in signed for b in signed if a < b and distance(a, b) <= max_bits]
    assert groups(signed, [tuple(x) for x in links]) == groups(signed, near)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(300, 301), (301, 300), (7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == groups({x for link in links for x in link}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def documents(rng):
    rows = [(10 + i, prose(rng, 400), "en", "a", i) for i in range(25)]
    for i in range(60):
        text = rng.choice(rows)[1].split(" ")
        text[rng.randrange(len(text))] = "changed"
        rows.append((1000 - i, " ".join(text), "en", "b", i))
    return rows + odd_documents(rng)


def test_groups_and_their_smallest_ids(spark):
    rows = documents(random.Random(7))
    prints = [plain_fingerprint(text, 4) for _, text, *_ in rows]
    near = [(a, b) for a in set(prints) for b in set(prints) if a < b and (a ^ b).bit_count() <= 4]
    assert near
    root = groups(set(prints), near)
    ids = {g: min((r[0] for r, p in zip(rows, prints) if root[p] == g and r[0] is not None), default=None) for g in set(root.values())}
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == Counter(
        (r[0], p, ids[root[p]]) for r, p in zip(rows, prints)
    )
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "'x' AS fingerprint", "0 AS `group`")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(ids.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.keep_one_of_each_group(docs).collect() == []
