"""Whitening of embeddings: principal components of exact covariances, scaled to variance one.

Components are whole numbers after scaling, so sums of products are exact, whatever the order in which
executors add them up, and so is the characteristic polynomial whose roots are the variances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.polynomial import characteristic_polynomial, largest_roots, null_vectors

#: Whole numbers up to this size are exact in a double.
EXACT = 1 << 53


def whole_vectors(rows: DataFrame, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as the long floor(``scale`` * x) + ``offset``.

    Embeddings that are NULL or have a NULL or non-finite component are left out, and so are those
    whose length is not the most frequent one (of equally frequent ones the greatest).
    """
    value = lambda x: x.cast("double")
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)) & ~F.isnan(value(x)))
    kept = rows.where(F.col("embedding").isNotNull() & sound)
    usual = kept.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    whole = F.transform("embedding", lambda x: (F.floor(value(x) * scale) + offset).cast("long"))
    return kept.where(F.size("embedding") == (usual["length"] if usual else 0)).select("vec_id", whole.alias("vector"))


def _matrix(vectors: pa.Array, origin: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(origin)) - origin


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns, as Python integers."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    square = int(np.abs(rows).max(initial=1)) ** 2
    if square > EXACT:
        return rows.astype(object).T @ rows.astype(object)
    step = max(1, EXACT // square)
    for low in range(0, len(rows), step):
        part = rows[low : low + step].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


@dataclass
class Whitening:
    """``count`` vectors, their sums around ``origin``, and the components with their variances and shares of all variance."""

    count: int
    origin: np.ndarray
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """The components of greatest variance over all ``vectors`` (whole numbers, one length).

    Tasks add up the products of their vectors; what reaches the driver is one matrix of the
    vectors' length.  Directions in which the vectors do not differ have no variance to scale, so
    fewer components are found when fewer have any.
    """
    first = vectors.select("vector").head()
    origin = np.array(first["vector"] if first else [], np.int64)
    size = len(origin)
    if not size:
        return Whitening(0, origin, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            rows = _matrix(batch["vector"], origin)
            total += _products(np.column_stack([np.ones(len(rows), np.int64), rows]))
        i, j = np.triu_indices(size + 1)
        yield pa.record_batch({"i": i.astype(np.int32), "j": j.astype(np.int32), "product": pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))})

    parts = vectors.select("vector").mapInArrow(add_up, "i int, j int, product decimal(38,0)")
    table = np.zeros((size + 1, size + 1), object)
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        table[i, j] = table[j, i] = int(product)
    n, sums = table[0, 0], table[0, 1:]
    scatter = (n * table[1:, 1:] - np.outer(sums, sums)).tolist()  # n * n times the covariance
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    trace = sum(scatter[k][k] for k in range(size))
    found = [(v, r.low / (n * n << r.bits), r.low / (trace << r.bits)) for r in roots for v in null_vectors(scatter, r)][:components]
    columns = [np.array(c) for c in zip(*found)] or [np.zeros((0, size)), np.zeros(0), np.zeros(0)]
    return Whitening(n, origin, sums, *columns)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` for each of ``vectors``.

    ``whitened`` has the vector's coordinate on each component, in standard deviations from the mean.
    ``deviation`` is its squared distance from the mean times the square of the model's count, exactly.
    """
    n, sums, origin = model.count, model.sums, model.origin
    mean = np.array([s / n for s in sums], float)
    scaled = model.components / np.sqrt(model.variances)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], origin)
            far = n * int(np.abs(rows).max(initial=0)) + max((abs(s) for s in sums), default=0)
            kind = np.int64 if len(origin) * far**2 < 1 << 63 else object
            deviation = ((n * rows.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
            whitened = (rows - mean) @ scaled.T
            lists = pa.ListArray.from_arrays(np.arange(0, whitened.size + 1, max(len(scaled), 1), dtype=np.int32)[: len(rows) + 1], whitened.ravel())
            yield pa.record_batch({"vec_id": batch["vec_id"], "deviation": pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)), "whitened": lists})

    if not len(model.components):
        return vectors.select("vec_id", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    return vectors.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    value = lambda i: F.col("whitened")[i]
    row = whitened.agg(*[F.covar_pop(value(i), value(j)) for i, j in pairs]).head() if pairs else []
    return max((abs(c - (i == j)) for c, (i, j) in zip(row, pairs) if c is not None), default=0.0)
