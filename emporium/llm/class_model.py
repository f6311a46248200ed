"""Scores of texts under a class-based bigram language model that is trained on the same corpus.

A word's probability is that of its class after the class of the word before, times the word's share
of its class.  Exchange clustering finds the classes: words move, round by round, to the class whose
preceding classes are most like their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.columns import written

CLASSES = 128
ROUNDS = 6
#: Words are dealt to classes by a key of so many bits, so the table of classes has a fixed size.
#: Words that share a key share a class; their counts stay apart.
KEY_BITS = 22
#: Bytes of text that share a dictionary, and bytes split into words at once.
CHUNK, SLICE = 1 << 26, 1 << 20
#: Ends each text and precedes its first word.
END = b""
_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def word_key(word: bytes) -> int:
    return crc32(word) & (1 << KEY_BITS) - 1


class _Numbers(dict):
    """Numbers for words: what ``number`` gives for a word and the words known before it."""

    def __init__(self, number):
        self.number = number

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.number(word, self)
        return found


def numbered(text: bytes | None, numbers: _Numbers) -> np.ndarray:
    """The numbers of the words of ``text``, A-Z in lower case, and of the end after them."""
    text, low, parts = text or b"", 0, []
    while low < len(text):
        space = _SPACE.search(text, low + SLICE)
        high = space.end() if space else len(text)
        words = text[low:high].lower().split()
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        low = high
    return np.concatenate([*parts, [numbers[END]]]).astype(np.int32)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    text = batch["text"].cast(pa.large_binary())
    yield from zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), (t.as_py() for t in text))


_ENCODED = pa.schema(
    [("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())), ("packed", pa.binary())]
    + [("id", pa.int32()), ("word", pa.binary()), ("count", pa.int64())]
)


def _encoded(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(rows, f.type)).cast(f.type) for f in _ENCODED], schema=_ENCODED)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as word numbers that hold within a chunk, and each chunk's words with their counts in training texts."""
    chunk, size = TaskContext.get().partitionId() << 32, 0
    ids, counts, texts = _Numbers(lambda _, known: len(known)), np.zeros(0, np.int64), []

    def packed() -> pa.RecordBatch:
        nonlocal counts
        doc_ids, held_out, words = zip(*texts)
        trained = [w for w, held in zip(words, held_out) if not held]
        more = np.bincount(np.concatenate(trained), minlength=len(ids)) if trained else np.zeros(len(ids), np.int64)
        more[: len(counts)] += counts
        counts = more
        texts.clear()
        data = pa.compress(np.concatenate(words).tobytes(), codec="zstd", asbytes=True)
        return _encoded(1, chunk=pa.array([chunk]), doc_ids=pa.array([doc_ids]), held_out=pa.array([held_out]), lengths=pa.array([[len(w) for w in words]]), packed=pa.array([data]))

    def dictionary() -> pa.RecordBatch:
        return _encoded(len(ids), chunk=pa.array(np.full(len(ids), chunk)), id=pa.array(np.arange(len(ids))), word=pa.array(list(ids), pa.binary()), count=pa.array(counts))

    for batch in batches:
        for doc_id, held_out, text in _texts(batch):
            texts.append((doc_id, held_out, numbered(text, ids)))
            size += len(text or b"") + 1
            if size > CHUNK:
                yield packed()
                yield dictionary()
                chunk, size, counts = chunk + 1, 0, counts[:0]
                ids.clear()
        if texts:
            yield packed()
    if size:
        yield dictionary()


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the key of each word in training texts, the keys of the words before it and how often they are."""
    keys, held, size = _Numbers(lambda word, _: word_key(word)), [], 0

    def counted() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        words, first = np.unique(pairs >> KEY_BITS, return_index=True)
        offsets = np.append(first, len(pairs)).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        return pa.record_batch({"word": words.astype(np.int32), "before": lists(pairs & (1 << KEY_BITS) - 1), "counts": lists(counts)})

    for batch in batches:
        for _, _, text in _texts(batch):
            words = numbered(text, keys).astype(np.int64)
            held.append(words << KEY_BITS | np.concatenate([words[-1:], words[:-1]]))
            size += len(words)
            if size > 1 << 22:
                yield counted()
                held, size = [], 0
                keys.clear()
    if held:
        yield counted()


def _contexts(batch: pa.RecordBatch, classes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row number, class before and count of each context of a batch of words, and the words."""
    lengths = np.diff(batch["before"].offsets.to_numpy())
    before = classes[batch["before"].flatten().to_numpy()]
    return np.repeat(np.arange(len(lengths)), lengths), before, batch["counts"].flatten().to_numpy(), batch["word"].to_numpy()


def _transitions(contexts: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often a word of each class (column) follows one of each class (row)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2)
        for batch in batches:
            row, before, counts, words = _contexts(batch, classes)
            total += np.bincount(before.astype(np.int64) * CLASSES + classes[words][row], weights=counts, minlength=CLASSES**2)
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "count": total[cells].astype(np.int64)})

    table = np.zeros(CLASSES**2)
    for cell, count in contexts.mapInArrow(add_up, "cell long, count long").groupBy("cell").agg(F.sum("count")).collect():
        table[cell] = count
    return table.reshape(CLASSES, CLASSES)


def exchange(contexts: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word key, and how often classes follow each other.

    In each round half of the words may move.  A word goes where the classes before it are most
    likely.  Only the table of classes, whose size is fixed, passes through the driver.
    """
    classes = (np.arange(1 << KEY_BITS) * 2654435761 >> 7) % CLASSES
    classes = classes.astype(np.int16)
    for number in range(rounds):
        table = _transitions(contexts, classes) + 0.01
        likely = np.log(table / table.sum(axis=0))

        def move(batches: Iterator[pa.RecordBatch], old: np.ndarray = classes, likely: np.ndarray = likely, turn: int = number % 2) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, before, counts, words = _contexts(batch, old)
                own = np.bincount(row * CLASSES + before, weights=counts, minlength=len(words) * CLASSES).reshape(-1, CLASSES)
                moves = words % 2 == turn
                to = (own[moves] @ likely).argmax(axis=1).astype(np.int16)
                yield pa.record_batch({"words": pa.array([words[moves].tobytes()]), "to": pa.array([to.tobytes()])})

        classes = classes.copy()
        for words, to in contexts.mapInArrow(move, "words binary, to binary").toLocalIterator():
            classes[np.frombuffer(words, np.int32)] = np.frombuffer(to, np.int16)
    return classes, _transitions(contexts, classes)


@dataclass
class Model:
    """Classes of word keys, tokens of each class, and log10 of the chance of each class (column) after each other.

    The last row is for words whose predecessor is unknown.  ``unknown`` is the chance of a word that
    no training text has; ``tokens`` and ``words`` count those of the training texts.
    """

    classes: np.ndarray
    sizes: np.ndarray
    after: np.ndarray
    unknown: float
    tokens: int
    words: int


def _smoothed(transitions: np.ndarray) -> np.ndarray:
    """Chances of classes after each class, mixed with their overall shares by how varied its successors are."""
    total = max(transitions.sum(), 1.0)
    share = transitions.sum(axis=0) / total
    seen, kinds = transitions.sum(axis=1, keepdims=True), (transitions > 0).sum(axis=1, keepdims=True)
    mixed = (transitions + kinds * share) / np.maximum(seen + kinds, 1)
    with np.errstate(divide="ignore"):
        return np.log10(np.vstack([np.where(seen > 0, mixed, share), share]))


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all ``docs`` (``doc_id``, ``text``), learned from those not ``held_out``.

    Words are runs of other characters than ASCII white space, A-Z in lower case; a text ends with
    one further token.  NULL and empty texts have that token alone.  ``n_known`` counts tokens found
    in the training texts, ``train_tokens`` all of those.  ``base_score`` is the text's probability by
    single words with one added to each count, ``score`` that of the class model; both take all
    unseen words as one.  Repeated rows are scored, and trained on, as often as they occur.

    Texts are worked through in chunks that have a dictionary each.  The words of all
    dictionaries meet once to be counted, and every chunk gets the counts of its own words back.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    encoded = written(rows.mapInArrow(_encode, "chunk long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, packed binary, id int, word binary, count long"))
    same = Window.partitionBy("word")
    number = F.row_number().over(same.orderBy("chunk"))
    words = encoded.where("word IS NOT NULL").select(
        "chunk", "id", F.crc32("word").bitwiseAND((1 << KEY_BITS) - 1).cast("int").alias("key"), F.sum("count").over(same).alias("count"), (number == 1).alias("first")
    )
    words = written(words)
    tokens, kinds, once = words.where("first AND count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1)).head()
    pairs = rows.where("NOT held_out").mapInArrow(_pairs, "word int, before array<int>, counts array<int>").repartition("word")
    contexts = written(pairs.groupBy("word").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("before", "counts")]))
    classes, transitions = exchange(contexts)
    model = Model(classes, transitions.sum(axis=0), _smoothed(transitions), (once + 1) / (tokens + 2), tokens, kinds)
    texts = encoded.where("packed IS NOT NULL").select("chunk", "doc_ids", "held_out", "lengths", "packed")
    return (
        texts.groupBy("chunk")
        .cogroup(words.select("chunk", "id", "key", "count").groupBy("chunk"))
        .applyInArrow(lambda own, dictionary: _score_chunk(own, dictionary, model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
        .withColumn("train_tokens", F.lit(tokens).cast("long"))
    )


def _score_chunk(texts: pa.Table, dictionary: pa.Table, model: Model) -> pa.Table:
    order = np.argsort(dictionary["id"].to_numpy())
    counts = dictionary["count"].to_numpy()[order]
    known = counts > 0
    base = np.log10((counts + 1) / (model.tokens + model.words + 1))
    classes = np.where(known, model.classes[dictionary["key"].to_numpy()[order]], CLASSES)
    sizes = np.append(model.sizes, 1)[classes]
    own = np.where(known, np.log10(np.maximum(counts, 1) / np.maximum(sizes, 1) * (1 - model.unknown)), np.log10(model.unknown))
    after = np.column_stack([model.after, np.zeros(CLASSES + 1)])  # an unknown word has no class to expect
    found = []
    for part in texts.to_pylist():
        lengths = np.array(part["lengths"])
        words = np.frombuffer(pa.decompress(part["packed"], int(lengths.sum()) * 4, codec="zstd"), np.int32)
        ends = np.cumsum(lengths)
        kinds = classes[words]
        before = np.roll(kinds, 1)
        before[ends - lengths] = kinds[ends - 1]  # the end token also precedes the first word
        sums = [np.add.reduceat(x, ends - lengths) for x in (known[words].astype(np.int64), base[words], own[words] + after[before, kinds])]
        found.append(pa.table([pa.array(part["doc_ids"], pa.int64()), pa.array(part["held_out"], pa.bool_()), pa.array(lengths), *map(pa.array, sums)], ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]))
    return pa.concat_tables(found)
