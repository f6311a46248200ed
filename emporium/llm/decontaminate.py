"""Training documents that hold passages of benchmark items, also edited or paraphrased ones."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm import text_bytes
from emporium.llm.columns import written

#: Benchmark text held by a task at once; a larger benchmark is worked through in blocks of this size.
BLOCK_BYTES = 1 << 25
#: Alignments computed together.
BATCH = 2048
MISMATCH, GAP = -0.5, -0.5
#: An alignment of so many words is no chance, whatever share of the item it is.
PASSAGE = 30
#: Shares of an item count as evidence from so many words on; of a shorter item nearly all must be there.
EVIDENCE, NEARLY_ALL = 9, 0.8
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[*range(33), *_PUNCTUATION]] = True
_VALUES = text_bytes.mix(np.arange(1, 257, dtype=np.uint64))
_FACTORS = text_bytes.mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)


#: Spaces and punctuation beyond ASCII, and characters of scripts that put no spaces between words.
_MARKS = "[" + "".join(c for c in map(chr, range(128, 1 << 16)) if unicodedata.category(c)[0] in "PZ") + "]"
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\x{30fc}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
#: Stands before each such character in the texts that are split into words.
_SINGLE = 127


def _pieces(column: pa.Array) -> Iterator[text_bytes.Texts]:
    """Lower-case texts with only ASCII between words, and characters of unspaced scripts set apart."""
    column = pc.replace_substring_regex(pc.utf8_lower(column), _MARKS, " ")
    return text_bytes.pieces(pc.replace_substring_regex(column, f"({_UNSPACED})", f" {chr(_SINGLE)}\\1 "))


def _tokens(texts: text_bytes.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and text number of each word, without punctuation, and whether it is of an unspaced script.

    There each two neighbouring characters are a word: one alone is too common to tell anything.
    """
    start, end, of = text_bytes.words(texts, _SEPARATOR)
    word, single = text_bytes.word_hashes(texts.data, start, end, _VALUES), texts.data[start] == _SINGLE
    if not single.any():
        return word, of, single
    pair = np.append(single[:-1] & single[1:] & (of[:-1] == of[1:]), False)
    first = np.flatnonzero(pair)
    joined = word.copy()
    joined[first] = text_bytes.mix(word[first] * _FACTORS[0] + word[first + 1] * _FACTORS[1])
    # The last character of a run is in the pair before it.
    keep = pair | ~np.append(False, pair[:-1])
    return joined[keep], of[keep], single[keep]


def _grams(word: np.ndarray, of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``n`` words of one text."""
    count = max(0, len(word) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total += word[i : i + count] * _FACTORS[i]
    at = np.flatnonzero(of[:count] == of[n - 1 :][:count])
    return text_bytes.mix(total[at]), at


def _find(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Positions of the ``values`` that are among the sorted ``known``."""
    if not len(known):
        return np.zeros(0, np.int64)
    filled = np.zeros(1 << max(16, len(known).bit_length() + 4), bool)
    low = np.uint64(len(filled) - 1)
    filled[known & low] = True
    likely = np.flatnonzero(filled[values & low])
    at = np.minimum(np.searchsorted(known, values[likely]), len(known) - 1)
    return likely[known[at] == values[likely]]


@dataclass
class Items:
    """Benchmark items of one block: their words, and their word n-grams in order of hash.

    ``enough`` is the score that is no chance for an item of any length.  ``weight`` is how rare each
    word is in the corpus, 1 on average over an item.
    """

    ids: list
    word: np.ndarray
    start: np.ndarray
    length: np.ndarray
    enough: np.ndarray
    weight: np.ndarray
    gram: np.ndarray
    item: np.ndarray
    at: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table, n: int) -> Items:
        parts = [(t.first, *_tokens(t)) for t in _pieces(rows["text"].combine_chunks())]
        word = np.concatenate([np.zeros(0, np.uint64), *(w for _, w, _, _ in parts)])
        of = np.concatenate([np.zeros(0, np.int64), *(first + o for first, _, o, _ in parts)])
        single = np.concatenate([np.zeros(0, bool), *(s for _, _, _, s in parts)])
        length = np.bincount(of, minlength=len(rows))
        start = np.cumsum(length) - length
        # Two characters say about a third of what a word says.
        enough = PASSAGE * (1 + 2 * np.bincount(of, weights=single, minlength=len(rows)) / np.maximum(length, 1))
        gram, at = _grams(word, of, n)
        order = np.argsort(gram, kind="stable")
        return cls(rows["item_id"].to_pylist(), word, start, length, enough, np.ones(len(word)), gram[order], of[at][order], (at - start[of[at]])[order])

    def rare(self, vocabulary: np.ndarray, counts: np.ndarray, n: int) -> Items:
        """Without the quarter of each item's n-grams whose words are the most frequent in the corpus.

        The rarest n-gram of each stretch stays, so that any ``PASSAGE`` words of a long item have one.
        Words tell what is common by chance; the n-grams' own counts would tell what was copied most.
        """
        weight = np.log1p(counts)[np.searchsorted(vocabulary, self.word)]
        first = self.start[self.item] + self.at
        common = sum(weight[first + i] for i in range(n))
        size = np.bincount(self.item, minlength=len(self.ids))
        ordered = np.append(common[np.lexsort((common, self.item))], 0)
        most = ordered[np.cumsum(size) - size + np.maximum(3 * size - 1, 0) // 4]
        keep = common <= most[self.item]
        # A passage has a whole stretch, wherever it begins.
        stretch = self.at // max(1, (PASSAGE - n + 2) // 2)
        order = np.lexsort((common, stretch, self.item))
        keep[order[np.append(True, (np.diff(self.item[order]) != 0) | (np.diff(stretch[order]) != 0))[: len(order)]]] = True
        return replace(self, gram=self.gram[keep], item=self.item[keep], at=self.at[keep])

    def weighed(self, vocabulary: np.ndarray, counts: np.ndarray, total: int) -> Items:
        """With the weights of words that occur ``counts`` times among the ``total`` words of the corpus."""
        rarity = np.log((total + 2) / (counts + 1))[np.searchsorted(vocabulary, self.word)]
        of = np.repeat(np.arange(len(self.ids)), self.length)
        mean = np.bincount(of, weights=rarity, minlength=len(self.ids)) / np.maximum(self.length, 1)
        return replace(self, weight=rarity / mean[of])

    def needed(self, item: np.ndarray, least: float) -> np.ndarray:
        """Share of each item's weight that its matching words must have."""
        evidence = self.enough[item] * EVIDENCE / PASSAGE
        return np.clip(evidence / self.length[item], least, max(least, NEARLY_ALL))


def align(items: list[np.ndarray], passages: list[np.ndarray], weights: list[np.ndarray] | None = None) -> np.ndarray:
    """Smith-Waterman score of each item in its passage by words, as a share of the item's length.

    A matching word counts 1, or its weight, a changed, added or missing one -0.5.
    """
    rows, width = max(map(len, items)), max(map(len, passages))
    # Padding equals no word: the two sides are padded with different odd values beside even hashes.
    a = np.full((len(items), rows), 1, np.uint64)
    b = np.full((len(items), width), 3, np.uint64)
    for i, (x, y) in enumerate(zip(items, passages)):
        a[i, : len(x)], b[i, : len(y)] = x & ~np.uint64(1), y & ~np.uint64(1)
    gain = np.ones((len(items), rows))
    for i, w in enumerate(weights or ()):
        gain[i, : len(w)] = w
    slope = -GAP * np.arange(width + 1)
    above, best = np.zeros((len(items), width + 1)), np.zeros(len(items))
    for i in range(rows):
        here = np.zeros_like(above)
        np.maximum(above[:, :-1] + np.where(a[:, i, None] == b, gain[:, i, None], MISMATCH), above[:, 1:] + GAP, out=here[:, 1:])
        here = np.maximum(np.maximum.accumulate(np.maximum(here, 0) + slope, axis=1) - slope, 0)
        best = np.maximum(best, here.max(axis=1))
        above = here
    return best / np.array([len(x) for x in items])


def _found(texts: text_bytes.Texts, items: Items, n: int, least: float) -> Iterator[tuple[int, int, float]]:
    """Text number, item number and score of each item found in a text."""
    word, of, _ = _tokens(texts)
    gram, first = _grams(word, of, n)
    hit = _find(items.gram, gram)
    low, high = np.searchsorted(items.gram, gram[hit]), np.searchsorted(items.gram, gram[hit], "right")
    times = high - low
    seed = np.repeat(low, times) + np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(first[hit], times)
    item = items.item[seed]
    # Seeds of one item that imply nearly the same place in a text share an alignment.
    slack = items.length[item] // 4 + 2
    origin = at - items.at[seed]
    pairs = np.unique(np.column_stack([of[at], item, origin // slack]), axis=0, return_index=True)[1]
    begins = np.searchsorted(of, np.arange(len(texts.start) + 1))
    best: dict[tuple[int, int], float] = {}
    for i in range(0, len(pairs), BATCH):
        chosen = pairs[i : i + BATCH]
        sides: tuple[list, list, list] = ([], [], [])
        for p in chosen:
            k, text, room = item[p], of[at[p]], 2 * slack[p]
            own = slice(items.start[k], items.start[k] + items.length[k])
            sides[0].append(items.word[own])
            sides[2].append(items.weight[own])
            sides[1].append(word[max(begins[text], origin[p] - room) : min(begins[text + 1], origin[p] + items.length[k] + room)])
        scores, of_item = align(*sides[:2]), item[chosen]
        held = scores * items.length[of_item] >= items.enough[of_item] - 1e-6
        # Common words alone, like "one of the most important", are in texts that never saw the item.
        if len(shares := np.flatnonzero((scores >= least) & ~held)):
            weighed = align(*([side[i] for i in shares] for side in sides))
            held[shares] = weighed >= items.needed(of_item[shares], least) - 1e-6
        for p, score, is_held in zip(chosen, scores, held):
            if is_held:
                key = (int(of[at[p]]), int(item[p]))
                best[key] = max(best.get(key, 0.0), float(score))
    for (text, k), score in best.items():
        yield text, k, score


def _seeds(docs: DataFrame, items: Items, n: int) -> Items:
    """The items with their rare n-grams only, after one pass that counts their words in the corpus."""
    vocabulary = np.unique(items.word)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        totals, words = np.zeros(len(known), np.int64), 0
        for batch in batches:
            for texts in _pieces(batch["text"]):
                word, _, _ = _tokens(texts)
                words += len(word)
                totals += np.bincount(np.searchsorted(known, word[_find(known, word)]), minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.record_batch({"word": np.append(some, -1), "n": np.append(totals[some], words)})

    counts = np.zeros(len(vocabulary) + 1, np.int64)  # the last one is that of all words
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return items.weighed(vocabulary, counts[:-1], counts[-1]).rare(vocabulary, counts[:-1], n)


_FOUND = "array<struct<item_id:long,score:double>>"


def _matches(items: Broadcast, n: int, least: float):
    @F.arrow_udf(_FOUND)
    def matches(column: pa.Array) -> pa.Array:
        known, rows = items.value, [[] for _ in range(len(column))]
        for texts in _pieces(column):
            for text, item, score in _found(texts, known, n, least):
                rows[texts.first + text].append({"item_id": known.ids[item], "score": score})
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))

    return matches


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, n: int = 3, least: float = 0.5) -> DataFrame:
    """``docs`` with ``matches``: the benchmark items each text holds, with alignment scores.

    Of each item's word n-grams all but the quarter of the most common words in all texts are seeds.
    Where a text has a seed, the item is aligned with the words around it; it is held if the
    alignment reaches a score of ``PASSAGE`` words, or ``least`` of the item's length.  In the latter
    case it must also reach ``least`` with words weighted by how rare they are in all texts, and as
    much as ``EVIDENCE`` average words weigh, or nearly all of a shorter item.  ``score`` is the
    alignment's share of the item's length.
    In scripts without spaces, as Chinese, Japanese and Thai, each two neighbouring characters are a
    word; a passage has three times as many.  ``matches`` is an array of structs of
    ``item_id`` and ``score``; it is empty for NULL and empty texts.  Items of fewer than ``n``
    words have no n-gram and are never found.  Repeated items are each reported.  A column ``matches``
    of ``docs`` is replaced.

    ``benchmark`` has ``item_id`` and ``text``.  It is read in blocks of ``BLOCK_BYTES``, so what a
    task holds is bounded; each further block costs another pass over the texts, which are written
    to the shared checkpoint folder in between.
    """
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    docs = docs.withColumn("matches", F.array().cast(_FOUND))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_seeds(docs, Items.read(rows, n), n))
        docs = docs.withColumn("matches", F.concat("matches", _matches(shared, n, least)("text")))
        if block + 1 < blocks:
            docs = written(docs)
    return docs


def keep_clean(docs: DataFrame, benchmark: DataFrame, n: int = 3, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return with_benchmark_matches(rows, benchmark, n, least).where(F.size("matches") == 0).select("row.*")
