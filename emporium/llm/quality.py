"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm import text_bytes
from emporium.llm.columns import checkpointed

#: Documents with this score or more are good.
GOOD = 0.7
#: Byte classes whose shares are features.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?'\"-()",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
}
FEATURES = (*CLASSES, "words", "word_length", "long_words", "repeated", "distinct", "odd_ends")
_CLASS = np.zeros(256, np.int64)
for _number, _members in enumerate(CLASSES.values(), 1):
    _CLASS[list(_members)] = _number
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(CLASSES["symbol"])] = True
_LETTERS = text_bytes.mix(np.arange(1, 257, dtype=np.uint64))


def statistics(texts: text_bytes.Texts) -> np.ndarray:
    """A row of transformed statistics (``FEATURES``) for each text; an empty text has zeros."""
    n = len(texts.start)
    size = texts.end - texts.start
    kinds = len(CLASSES) + 1
    number = np.repeat(np.arange(n), size)
    shares = np.bincount(number * kinds + _CLASS[texts.data], minlength=n * kinds).reshape(n, kinds)[:, 1:] / np.maximum(size, 1)[:, None]
    start, end, of = text_bytes.words(texts)
    count = np.bincount(of, minlength=n)
    per_word = lambda weights: np.bincount(of, weights=weights, minlength=n) / np.maximum(count, 1)
    hashes = text_bytes.word_hashes(texts.data, start, end, _LETTERS)
    again = np.zeros(len(start), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((hashes, of))
    new = np.ones(len(start), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    distinct = np.bincount(of[order], weights=new, minlength=n)
    return np.column_stack(
        [
            np.sqrt(shares),
            np.log1p(count),
            np.log1p(per_word(end - start)),
            np.sqrt(per_word(end - start > 20)),
            np.sqrt(per_word(again)),
            np.log1p(distinct) - 0.8 * np.log1p(count),
            np.sqrt(per_word(_SYMBOL[texts.data[end - 1]] if len(end) else np.zeros(0))),
        ]
    )


def _per_text(column: pa.Array) -> np.ndarray:
    parts = [statistics(texts) for texts in text_bytes.pieces(column)]
    return np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    values = _per_text(text)
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32), values.ravel())


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the class covariances and log weights; index 1 is good quality."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    offsets: list[float]
    constant: float | None = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality from the difference of the classes' log densities."""
        if self.constant is not None:
            return np.full(len(x), self.constant)
        log = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))


def fit(labelled: DataFrame, shrink: float = 0.1, floor: float = 1e-3) -> Discriminant:
    """Fit on all rows of ``labelled`` (``features``, ``quality`` 0 or 1).

    Counts, sums and products are aggregated by Spark; only one row for each class reaches the
    driver.  Each class covariance is drawn by ``shrink`` to the pooled one, and ``floor`` is added
    to its diagonal.  With rows of one class only, every score is that class; with none, 0.5.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = lambda i: F.col("features")[i]
    sums = [F.sum(x(i)).alias(f"s{i}") for i in range(d)] + [F.sum(x(i) * x(j)).alias(f"p{i}_{j}") for i, j in pairs]
    rows = {r["quality"]: r for r in labelled.where("quality IN (0, 1)").groupBy("quality").agg(F.count("*").alias("n"), *sums).collect()}
    if len(rows) < 2:
        return Discriminant([], [], [], constant=float(next(iter(rows), 0.5)))
    counts = [rows[k]["n"] for k in (0, 1)]
    means = [np.array([rows[k][f"s{i}"] for i in range(d)]) / rows[k]["n"] for k in (0, 1)]
    scatter = []
    for k in (0, 1):
        products = np.zeros((d, d))
        for i, j in pairs:
            products[i, j] = products[j, i] = rows[k][f"p{i}_{j}"] / counts[k]
        scatter.append(products - np.outer(means[k], means[k]))
    pooled = (counts[0] * scatter[0] + counts[1] * scatter[1]) / sum(counts)
    factors, offsets = [], []
    for k in (0, 1):
        factor = np.linalg.cholesky((1 - shrink) * scatter[k] + shrink * pooled + floor * np.eye(d))
        factors.append(np.linalg.inv(factor))
        offsets.append(float(np.log(counts[k]) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, factors, offsets)


def held_out(doc_id: Column) -> Column:
    """Documents kept apart for testing: a quarter by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every row, kept in the shared folder since fitting and scoring read them."""
    return checkpointed(docs.select("doc_id", text_statistics("text").alias("features")))


def fit_on_labels(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled documents that are not held out; NULL ids and labels are left out."""
    known = labels.select("doc_id", "quality").where("quality IS NOT NULL").distinct()
    return fit(features.where(~held_out(F.col("doc_id"))).join(known, "doc_id"))


def score(model: Discriminant, features: Column) -> Column:
    """Score of each row of statistics, 0 to 1."""

    @F.arrow_udf("double")
    def scored(rows: pa.Array) -> pa.Array:
        values = rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return pa.array(model.score(values))

    return scored(features)


def keep_good(docs: DataFrame, model: Discriminant, least: float = GOOD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    scored = docs.select(F.struct("*").alias("row"), score(model, text_statistics("text")).alias("score"))
    return scored.where(F.col("score") >= least).select("row.*")
