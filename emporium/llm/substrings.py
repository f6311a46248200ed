"""Removal of byte strings that earlier documents hold too, by suffix sorting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm import text_bytes
from emporium.llm.columns import release_shuffles, text_key, written

#: Bytes of the short strings whose least hash names a window.
ANCHOR = 16
#: Least number of groups that keys are dealt to, and bytes of text for each further one.
BUCKETS, BUCKET_BYTES = 64, 1 << 25
#: Bytes of open strings whose suffixes are sorted together.
STRING_BYTES = 1 << 22
#: Windows hashed at once.
_SLICE = 1 << 19
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93
_LAST = (1 << 63) - 1
#: Low bits of a hash that give way to its place within a slice.
_PLACE = np.uint64((1 << 20) - 1)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if step < width else values


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(count, _BASE, np.uint64), np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _string_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _A * up[:-1], out=total[1:])
    return text_bytes.mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def runs(texts: text_bytes.Texts, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, key, hash, start and size of the strings that cover all windows of the texts.

    A window's key is the least hash of its ``ANCHOR``-byte strings, so equal windows have equal
    keys.  Neighbouring windows with one key form a run, whose bytes are one string.  A window that
    has the string of its key twice, as in text that repeats itself, is a run of its own with its own
    hash as key.  Else one key would hold such a text whole; so, no run is longer than
    ``2 * window - ANCHOR`` bytes.
    """
    for low in range(0, len(texts.data), _SLICE):
        data = texts.data[low : low + _SLICE + window - 1]
        count = len(data) - window + 1
        if count <= 0:
            return
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        words = np.ndarray((len(data) + 1,), "<u8", padded.data, strides=(1,))[: len(data)].copy()
        short = len(data) - ANCHOR + 1
        hashes = text_bytes.mix(words[:short] * _A ^ words[8 : short + 8] * _B)
        place = np.arange(short, dtype=np.uint64)
        first, last = (
            _least_in_window(hashes & ~_PLACE | side, window - ANCHOR + 1) & _PLACE for side in (place, _PLACE - place)
        )
        key, twice = hashes[first], np.flatnonzero(first != _PLACE - last)
        key[twice] = _string_hashes(data, twice, twice + window)
        of = np.searchsorted(texts.end, np.arange(low, low + count), "right")
        inside = np.arange(low, low + count) + window <= texts.end[of]
        new = np.ones(count, bool)
        new[1:] = (key[1:] != key[:-1]) | (of[1:] != of[:-1]) | (inside[1:] != inside[:-1])
        new[twice] = True
        first = np.flatnonzero(new)
        after = np.append(first[1:], count)
        first, after = first[inside[first]], after[inside[first]]
        end = after + window - 1
        yield of[first], text_bytes.mix(key[first]), _string_hashes(data, first, end), first + low - texts.start[of[first]], end - first


def _lists(counts: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(values.astype(kind.to_pandas_dtype(), copy=False), kind))


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _united(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and end of each stretch of strings of one group that overlap or touch; rows go by group and start."""
    base = group.astype(np.int64) << 32
    reach = np.maximum.accumulate(base + end)
    new = np.ones(len(group), bool)
    new[1:] = base[1:] + start[1:] > reach[:-1]
    last = np.flatnonzero(np.append(new[1:], True)[: len(group)])
    return np.flatnonzero(new), reach[last] - base[last]


def _packed_runs(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """All runs, packed by bucket: the documents of a bucket, and the runs of each.

    Runs are dealt by key.  Of equal strings in a piece only those of the smallest document are;
    the others are repeats already, have a negative ``size``, are united with their neighbours and
    are dealt by document, so a string that very many documents hold is no burden to the bucket of
    its key.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc"].to_numpy(), batch["text_key"].to_numpy()
            for piece in text_bytes.pieces(batch["text"]):
                if parts := list(runs(piece, window)):
                    of, *rest = map(np.concatenate, zip(*parts))
                    yield packed(ids, texts, of + piece.first, *rest)

    def packed(ids, texts, of, key, seg, start, size) -> pa.RecordBatch:
        order = np.lexsort((ids[of], seg, key))
        same = _groups(key[order], seg[order])
        settled = np.zeros(len(of), bool)
        settled[order] = ids[of[order]] > np.repeat(ids[of[order[same]]], np.diff(np.append(same, len(of))))
        key, seg, size = np.where(settled, texts[of].view(np.uint64), key), np.where(settled, 0, seg), np.where(settled, -size, size)
        # The bucket and the upper half of a key name it; a chance match only opens a string in vain.
        bucket = (key % np.uint64(1 << 32) % np.uint64(buckets)).astype(np.int32)
        key = (key >> np.uint64(32)).astype(np.uint32)
        order = np.lexsort((start, of, bucket))
        of, key, seg, start, size, bucket = (x[order] for x in (of, key, seg, start, size, bucket))
        # Only neighbouring repeats of one document are in one group.
        alone = np.append(True, (size[1:] > 0) | (size[:-1] > 0) | (of[1:] != of[:-1]) | (bucket[1:] != bucket[:-1]))[: len(of)]
        at, end = _united(np.cumsum(alone), start, start + np.abs(size))
        of, key, seg, start, size, bucket = (x[at] for x in (of, key, seg, start, size, bucket))
        size = np.where(size < 0, start - end, size)
        doc_at, bucket_at = _groups(bucket, of), _groups(bucket)
        docs_in = np.diff(np.append(np.searchsorted(doc_at, bucket_at), len(doc_at)))
        runs_in = np.diff(np.append(bucket_at, len(of)))
        return pa.record_batch(
            {
                "bucket": pa.array(bucket[bucket_at]),
                "doc": _lists(docs_in, ids[of[doc_at]], pa.int64()),
                "text_key": _lists(docs_in, texts[of[doc_at]], pa.int64()),
                "runs": _lists(docs_in, np.diff(np.append(doc_at, len(of))), pa.int32()),
                "key": _lists(runs_in, key.view(np.int32), pa.int32()),
                "seg": _lists(runs_in, seg.view(np.int64), pa.int64()),
                "start": _lists(runs_in, start, pa.int32()),
                "size": _lists(runs_in, size, pa.int32()),
            }
        )

    schema = (
        "bucket int, doc array<long>, text_key array<long>, runs array<int>, "
        "key array<int>, seg array<long>, start array<int>, size array<int>"
    )
    return docs.select("doc", "text_key", "text").mapInArrow(pack, schema)


def _flat(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[n].combine_chunks().flatten().to_numpy() for n in names]


def _sort_out(table: pa.Table) -> pa.Table:
    """Per document, its runs that an earlier one repeats whole, and the open ones that need their text.

    A string equal to one of a smaller document is covered.  The first of equal strings is open if
    other strings have its key, since they may share a window.
    """
    doc, text, count, key, seg, start, size = _flat(table, "doc", "text_key", "runs", "key", "seg", "start", "size")
    doc, text = np.repeat(doc, count), np.repeat(text, count)
    key = (table["bucket"][0].as_py() << 32) + key.view(np.uint32).astype(np.int64)
    settled = size < 0
    repeats = [x[settled] for x in (doc, text, key, start, -size)]
    doc, text, key, seg, start, size = (x[~settled] for x in (doc, text, key, seg, start, size))
    order = np.lexsort((doc, seg, key))
    doc, text, key, seg, start, size = (x[order] for x in (doc, text, key, seg, start, size))
    same = _groups(key, seg)
    covered = doc > np.repeat(doc[same], np.diff(np.append(same, len(doc))))
    keys = _groups(key)
    spread = np.diff(np.append(keys, len(doc)))
    strings = np.diff(np.append(np.searchsorted(same, keys), len(same)))
    several = (strings > 1) & (np.minimum.reduceat(doc, keys) < np.maximum.reduceat(doc, keys)) if len(keys) else strings > 1
    wanted = np.flatnonzero(covered | np.repeat(several, spread))
    chosen = zip((doc, text, key, start, size), repeats)
    doc, text, key, start, size = (np.concatenate([x[wanted], y]) for x, y in chosen)
    covered = np.append(covered[wanted], np.ones(len(repeats[0]), bool))
    order = np.lexsort((start, covered, text, doc))
    doc, text, key, start, size, covered = (x[order] for x in (doc, text, key, start, size, covered))
    alone = np.append(True, ~covered[1:] | ~covered[:-1] | (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]))[: len(doc)]
    at, end = _united(np.cumsum(alone), start, start + size)
    doc, text, key, start, covered = (x[at] for x in (doc, text, key, start, covered))
    size = end - start
    at = _groups(doc, text)
    counts = np.diff(np.append(at, len(doc)))
    return pa.table(
        {
            "doc": doc[at],
            "text_key": text[at],
            "key": _lists(counts, np.where(covered, 0, key), pa.int64()),
            "start": _lists(counts, start, pa.int32()),
            "size": _lists(counts, np.where(covered, -size, size), pa.int32()),
        }
    )


def _gather(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(int(size.sum()))]


@F.arrow_udf(T.BinaryType())
def _compressed(text: pa.Array) -> pa.Array:
    """Texts at less than half their size, since the shuffle's own compression gains little on text."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return pa.array([compress(t.as_buffer()) for t in text], pa.binary())


def _unpacked(text: pa.BinaryScalar) -> bytes:
    return zstandard.ZstdDecompressor().decompress(text.as_buffer())


def _open_strings(buckets: int):
    """Text of the open runs, packed by bucket of their key."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = batch["start"].value_lengths().to_numpy()
            key, start, size = _flat(table, "key", "start", "size")
            of = np.repeat(np.arange(len(batch)), lengths)
            texts = [_unpacked(t) for t in batch["text"]]
            offsets = np.cumsum([0, *map(len, texts)])
            data = np.frombuffer(b"".join(texts), np.uint8)
            bucket = (key.view(np.uint64) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            order = order[size[order] > 0]
            if not len(order):
                continue
            at = _groups(bucket[order])
            counts = np.diff(np.append(at, len(order)))
            strings = []
            for low, count in zip(at, counts):
                some = order[low : low + count]
                text = _gather(data, offsets[of[some]] + start[some], size[some].astype(np.int64))
                strings.append(zstandard.ZstdCompressor(level=3).compress(text))
            yield pa.record_batch(
                {
                    "bucket": bucket[order[at]],
                    "doc": _lists(counts, batch["doc"].to_numpy()[of[order]], pa.int64()),
                    "text_key": _lists(counts, batch["text_key"].to_numpy()[of[order]], pa.int64()),
                    "start": _lists(counts, start[order], pa.int32()),
                    "size": _lists(counts, size[order], pa.int32()),
                    "strings": pa.array(strings, pa.binary()),
                }
            )

    return cut


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    differs = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differs.bit_length() + 7) // 8


def repeat_lengths(suffixes: list[bytes], doc: list[int], least: int) -> list[int]:
    """For each suffix, in sorted order, the longest prefix of ``least`` bytes or more that a smaller document has.

    The scan keeps a stack of open common-prefix intervals.  An interval closes with all its
    occurrences: those of other than its smallest document have their length, and the rest go up
    to the interval around it.
    """
    reach = [0] * len(suffixes)
    stack: list[tuple[int, list[int]]] = []
    for i, suffix in enumerate(suffixes):
        following = _common(suffix, suffixes[i + 1]) if i + 1 < len(suffixes) else 0
        loose = [i]
        while stack and stack[-1][0] > following:
            depth, members = stack.pop()
            members += loose
            first = min(doc[m] for m in members)
            loose = []
            for m in members:
                if doc[m] > first:
                    reach[m] = depth
                else:
                    loose.append(m)
        if following >= least:
            if stack and stack[-1][0] == following:
                stack[-1][1].extend(loose)
            else:
                stack.append((following, loose))
    return reach


def _repeats(window: int):
    """Parts of open strings that smaller documents share, per document."""

    def find(table: pa.Table) -> pa.Table:
        doc, text, start, size = _flat(table, "doc", "text_key", "start", "size")
        raw = b"".join(map(_unpacked, table["strings"]))
        data = np.frombuffer(raw, np.uint8)
        base = np.cumsum(size, dtype=np.int64) - size
        windows = size - window + 1
        of = np.repeat(np.arange(len(size)), windows)
        at = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = base[of] + at
        hashes = np.empty(len(place), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(base, np.arange(0, len(data), _SLICE)), len(size)))
        for a, b in zip(cuts, cuts[1:]):
            some, first = slice(*np.searchsorted(of, [a, b])), base[a]
            here = place[some] - first
            hashes[some] = _string_hashes(data[first : base[b - 1] + size[b - 1]], here, here + window)
        # A string that every occurrence continues to the left by the same byte lies in a longer one.
        left = np.where(at > 0, data[place - 1].astype(np.int16), np.int16(256))
        order = np.argsort(hashes)
        groups = _groups(hashes[order])
        spread = np.diff(np.append(groups, len(order)))
        low, high = (f.reduceat(doc[of[order]], groups) for f in (np.minimum, np.maximum))
        left_low, left_high = (f.reduceat(left[order], groups) for f in (np.minimum, np.maximum))
        chosen = order[np.repeat((low < high) & ((left_low < left_high) | (left_low == 256)), spread)]
        suffixes = [raw[a:b] for a, b in zip(place[chosen].tolist(), (base + size)[of[chosen]].tolist())]
        rank = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        reach = np.array(repeat_lengths([suffixes[r] for r in rank], doc[of[chosen[rank]]].tolist(), window), np.int64)
        found = chosen[rank][reach > 0] if len(rank) else chosen
        reach = reach[reach > 0]
        order = np.lexsort((text[of[found]], doc[of[found]]))
        found, reach = found[order], reach[order]
        owner, key = doc[of[found]], text[of[found]]
        first = _groups(owner, key)
        counts = np.diff(np.append(first, len(found)))
        return pa.table(
            {
                "doc": owner[first],
                "text_key": key[first],
                "start": _lists(counts, start[of[found]] + at[found], pa.int32()),
                "size": _lists(counts, reach, pa.int32()),
            }
        )

    return find


_SPANS = T.ArrayType(T.StructType().add("start", "integer").add("size", "integer"))


@F.arrow_udf(T.StructType().add("n_bytes", T.LongType()).add("kept", T.BinaryType()).add("spans", _SPANS))
def _without(text: pa.Array, start: pa.Array, size: pa.Array) -> pa.Array:
    rows = []
    for whole, starts, sizes in zip(text, start, size):
        data = np.frombuffer(_unpacked(whole), np.uint8)
        change = np.zeros(len(data) + 1, np.int32)
        begins = starts.values.to_numpy()
        np.add.at(change, begins, 1)
        np.add.at(change, begins + sizes.values.to_numpy(), -1)
        gone = np.cumsum(change[:-1]) > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2).tolist()
        rows.append({"n_bytes": len(data), "kept": data[~gone].tobytes(), "spans": [{"start": a, "size": b - a} for a, b in edges]})
    kind = pa.struct([("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("size", pa.int32())])))])
    return pa.array(rows, kind)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Texts without the bytes of every ``window``-byte string that a document of smaller id holds too.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay) and ``spans`` (maximal removed
    runs, ``start`` and ``size`` in bytes of the UTF-8 text).  Strings are compared on the texts as
    they come in and never cross documents.

    Each text is cut into short overlapping strings whose keys depend on their content alone, so
    equal windows meet.  Strings that are equal as a whole are settled by hash.  Of the others only
    those that share a key send their text, and their suffixes are sorted: common-prefix intervals
    with differing bytes to the left are the maximal repeats, with all their occurrences.

    NULL text is empty.  A NULL id is larger than all others.  Rows with one id do not remove from
    each other; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text_size = texts.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    partitions = max(partitions, text_size // BUCKET_BYTES)
    buckets = max(BUCKETS, partitions)
    found = written(
        _packed_runs(texts, window, buckets)
        .repartition(partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_sort_out, "doc long, text_key long, key array<long>, start array<int>, size array<int>")
    )
    open_bytes = found.select(F.aggregate("size", F.lit(0).cast("long"), lambda t, s: t + F.greatest(s, F.lit(0))).alias("n")).agg(F.sum("n")).head()[0]
    strings = max(buckets, (open_bytes or 0) // STRING_BYTES)
    release_shuffles(spark)
    # Both joins below read these three columns, so the texts are shuffled once.
    packed = texts.select("doc", "text_key", _compressed("text").alias("text"))
    merged = lambda name: F.flatten(F.transform("parts", lambda p: p[name])).alias(name)
    by_doc = lambda rows, *names: rows.groupBy("doc", "text_key").agg(F.collect_list(F.struct(*names)).alias("parts")).select(
        "doc", "text_key", *map(merged, names)
    )
    still_open = found.where(F.exists("size", lambda s: s > 0)).select(
        "doc",
        "text_key",
        F.transform(F.filter(F.arrays_zip("key", "start", "size"), lambda r: r["size"] > 0), lambda r: r).alias("open"),
    )
    still_open = still_open.select("doc", "text_key", "open.key", "open.start", "open.size")
    shared = (
        packed.join(by_doc(still_open, "key", "start", "size"), ["doc", "text_key"])
        .mapInArrow(
            _open_strings(strings),
            "bucket int, doc array<long>, text_key array<long>, start array<int>, size array<int>, strings binary",
        )
        .groupBy("bucket")
        .applyInArrow(_repeats(window), "doc long, text_key long, start array<int>, size array<int>")
    )
    covered = found.select("doc", "text_key", F.filter(F.arrays_zip("start", "size"), lambda r: r["size"] < 0).alias("covered")).select(
        "doc", "text_key", "covered.start", F.transform("covered.size", lambda s: -s).alias("size")
    )
    removed = by_doc(covered.unionByName(shared), "start", "size")
    none = F.array().cast("array<int>")
    return (
        packed.join(removed, ["doc", "text_key"], "left")
        .select("doc", _without("text", F.coalesce("start", none), F.coalesce("size", none)).alias("left"))
        .select(F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "left.n_bytes", "left.kept", "left.spans")
    )
