"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.columns import checkpointed, join_documents, text_key
from emporium.llm.components import connected_components

BITS = 64
SEED = 42
#: Variants compared at once; a group with more is split on further bits.
GROUP_VARIANTS = 1 << 22
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingle hashes whose bits are counted at once.
_BATCH = 1 << 14


def _hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    found = text.translate(_LOWER).split()
    if not found:
        return
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[words - 1 :] or [len(joined)]
    for i in range(0, len(ends), _BATCH):
        spans = zip(starts[i : i + _BATCH], ends[i : i + _BATCH])
        yield np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes, words: int = 4) -> int:
    """A bit is 1 if over half of the hashes of all ``words``-word shingles have it; without words, 0.

    A text with fewer words is one shingle.  Words are split at ASCII white space, A-Z in lower
    case.
    """
    count, ones = 0, np.zeros(BITS, np.int64)
    for hashes in _hashes(text, words):
        count += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, as a signed long."""

    @F.arrow_udf("long")
    def column(texts: pa.Array) -> pa.Array:
        prints = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn("fingerprint", column("text"))


def _flips(bits: int, most: int) -> list[int]:
    """All masks of ``most`` or fewer of the lowest ``bits`` bits, fewest first."""
    return [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]


def _meet(prints: np.ndarray, top: np.ndarray, prefix: int, half: int, less: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links among ``prints`` that share a variant whose first ``prefix`` bits are ``top``.

    ``half`` flips are allowed to each fingerprint and ``less`` to one of two that meet.
    """
    used = np.bitwise_count((prints ^ top) >> np.uint64(BITS - prefix)) if prefix else np.zeros(len(prints), np.uint8)
    prints, used = prints[used <= half], used[used <= half]
    rest = BITS - prefix
    sizes = [sum(comb(rest, n) for n in range(half - u + 1)) for u in range(half + 1)]
    if len(prints) < 2:
        return
    if sum(sizes[u] * int((used == u).sum()) for u in range(half + 1)) > GROUP_VARIANTS and rest > 8:
        for bit in (0, 1):
            yield from _meet(prints, top | np.uint64(bit << (rest - 1)), prefix + 1, half, less)
        return
    low = np.uint64((1 << rest) - 1)
    variants, owners, flips = [], [], []
    for u in range(half + 1):
        own = np.flatnonzero(used == u)
        masks = np.array(_flips(rest, half - u), np.uint64)
        variants.append((((prints[own] & low) | top)[:, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)).astype(np.int32))
        flips.append(np.tile(np.bitwise_count(masks) + np.uint8(u), len(own)))
    variant, owner, flip = map(np.concatenate, (variants, owners, flips))
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    at = np.minimum(np.searchsorted(shared, variant), len(shared) - 1)
    met = np.flatnonzero(shared[at] == variant)
    at, owner, flip = at[met], owner[met], flip[met]
    order = np.lexsort((owner, flip, at))
    at, owner, flip = at[order], owner[order], flip[order]
    opens = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    centre = np.repeat(opens, np.diff(np.append(opens, len(at))))
    links = np.unique(np.column_stack([owner, owner[centre]])[flip[centre] <= less], axis=0)
    yield prints[links[:, 0]], prints[links[:, 1]]


def _local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value and the smallest value it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints ``max_bits`` or fewer bits apart.

    ``prints`` holds distinct values in ``fingerprint``.  Two of them are that near exactly if
    some value lies within half the distance of both, so each emits all its variants within half
    the distance and equal variants meet.  A group holds the variants with the same first bits:
    a fingerprint is sent once to each group it has variants in, where the rest of the bits are
    flipped.  Within a group, fingerprints at a common variant are tied to one of them rather
    than to each other, the distance of each tie is verified, and only ties to the smallest
    fingerprint reached in the group leave it.
    """
    less, half = max_bits // 2, (max_bits + 1) // 2
    count = prints.count()
    every = count * sum(comb(BITS, n) for n in range(half + 1))
    prefix = min(32, max(1, round(log2(max(1, every) / GROUP_VARIANTS))))
    masks = F.array(*[F.lit(m) for m in _flips(prefix, half)])
    top = F.shiftrightunsigned("fingerprint", BITS - prefix)
    groups = prints.select("fingerprint", F.explode(F.transform(masks, lambda m: top.bitwiseXOR(m))).alias("top"))

    def meet(group: pa.Table) -> pa.Table:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        start = np.uint64(group["top"][0].as_py() << (BITS - prefix))
        found = list(_meet(values, start, prefix, half, less))
        if not found:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = (np.concatenate(x) for x in zip(*found))
        near = np.bitwise_count(a ^ b) <= max_bits
        node, root = _local_roots(a[near].view(np.int64), b[near].view(np.int64))
        tied = node != root
        return pa.table({"a": node[tied], "b": root[tied]})

    return groups.groupBy("top").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints
    differ in ``max_bits`` or fewer bits; ``component_id`` is the smallest id reachable, and
    ``group`` names the component by its smallest fingerprint.  NULL and empty texts have
    fingerprint 0 and are linked like others.  NULL ids are ignored unless a component has no
    other, which then has NULL.  Repeated rows are all returned.
    """
    texts = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    own = checkpointed(fingerprints(texts, words).select("doc_id", "text_key", "fingerprint"))
    prints = checkpointed(own.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    placed = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("group")
    )
    ids = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    return own.join(placed.select("fingerprint", "group").join(ids, "group"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "group", "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs``, with all its columns, of each group of near-duplicates.

    It is the one with the smallest id; NULL ids come last, and repeated rows count once.
    """
    groups = near_duplicates(docs, words, max_bits)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first"))
    first = first.select("first.doc_id", "first.text_key")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"))
    kept = join_documents(rows, first, "left_semi")
    again = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    return kept.withColumn("again", again).where("again = 1").select("row.*")
