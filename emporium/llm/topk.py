"""Exact search for the vectors with the highest inner products, over cover trees of queries and data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of data, and in one block of queries.
BLOCK = 1 << 15
QUERY_BLOCK = 1 << 12
#: A node with this many vectors or fewer is compared vector by vector.
LEAF = 256


@dataclass
class Node:
    """Vectors ``order[low:high]`` of a tree, all within ``radius`` of ``centre``."""

    low: int
    high: int
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, Node]:
    """Order of the vectors, and the root of a tree over it.

    The children of a node are centred on vectors that are more than half its radius apart, and
    every vector goes to the nearest.  Where that takes over 16 centres, the rest of the vectors
    go to the nearest of those; the radii are measured, so they hold all the same.
    """

    def build(members: np.ndarray, low: int) -> Node:
        own = vectors[members]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        radius = float(distance.max(initial=0.0))
        node = Node(low, low + len(members), centre, radius, [])
        order[low : low + len(members)] = members
        if len(members) <= LEAF or radius == 0:
            return node
        nearest, of = np.full(len(members), np.inf), np.zeros(len(members), np.int64)
        pick = int(distance.argmax())
        for number in range(16):
            gap = np.sqrt(((own - own[pick]) ** 2).sum(axis=1))
            closer = gap < nearest
            nearest[closer], of[closer] = gap[closer], number
            pick = int(nearest.argmax())
            if nearest[pick] <= radius / 2:
                break
        for number in np.unique(of):
            node.children.append(build(members[of == number], low))
            low = node.children[-1].high
        return node

    order = np.zeros(len(vectors), np.int64)
    return order, build(np.arange(len(vectors)), 0)


class Search:
    """The best ``k`` vectors of one block for each query of another."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.k = k
        order, self.query_root = cover_tree(queries)
        self.query_ids, self.queries = query_ids[order], queries[order]
        order, self.root = cover_tree(vectors)
        self.ids, self.vectors = ids[order], vectors[order]
        self.score = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def _bound(self, q: Node, d: Node) -> float:
        """No inner product between the two nodes is above this."""
        spread = q.radius * float(np.linalg.norm(d.centre)) + d.radius * float(np.linalg.norm(q.centre)) + q.radius * d.radius
        return float(q.centre @ d.centre) + spread * (1 + 1e-9) + 1e-3

    def _compare(self, q: Node, d: Node) -> None:
        scores = self.queries[q.low : q.high] @ self.vectors[d.low : d.high].T
        ids = np.broadcast_to(self.ids[d.low : d.high], scores.shape)
        scores = np.where(ids == self.query_ids[q.low : q.high, None], -np.inf, scores)
        scores = np.concatenate([self.score[q.low : q.high], scores], axis=1)
        ids = np.concatenate([self.found[q.low : q.high], ids], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.score[q.low : q.high] = np.take_along_axis(scores, best, axis=1)
        self.found[q.low : q.high] = np.take_along_axis(ids, best, axis=1)

    def _visit(self, q: Node, d: Node) -> None:
        # A node is skipped only if it can't even tie with the worst k-th score of the queries.
        if self._bound(q, d) < self.score[q.low : q.high, -1].min(initial=np.inf):
            return
        if not q.children and not d.children:
            self._compare(q, d)
        elif d.children and (not q.children or d.radius >= q.radius):
            for child in sorted(d.children, key=lambda c: -float(q.centre @ c.centre)):
                self._visit(q, child)
        else:
            for child in q.children:
                self._visit(child, d)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query id, vector id and score of each result."""
        if len(self.queries) and len(self.vectors):
            self._visit(self.query_root, self.root)
        row, column = np.nonzero(np.isfinite(self.score))
        return self.query_ids[row], self.found[row, column], self.score[row, column].astype(np.int64)


def whole_vectors(rows: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(``scale`` * x).

    Vectors that are NULL or have a NULL or non-finite component are left out.
    """
    value = lambda x: x.cast("double")
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)) & ~F.isnan(value(x)))
    whole = F.transform("embedding", lambda x: F.floor(value(x) * scale).cast("double"))
    return rows.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("vector"))


def _blocks(vectors: DataFrame, blocks: int, name: str) -> DataFrame:
    """Vectors of one length packed into ``blocks`` blocks of about equal size, numbered from 0."""
    number = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")
    return vectors.groupBy(F.size("vector").alias("length"), number.alias(name)).agg(
        F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_vectors")
    )


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have ``vec_id`` and whole numbers in ``vector``.  A query is no candidate of its
    own, ties go to the smaller id, and with fewer candidates all are returned.  Only vectors of
    one length are compared.  Rows without an id are left out; repeated rows of a vector are
    repeated candidates, repeated queries are searched once.

    Every block of queries meets every block of vectors of its length, where the pair is searched
    by two cover trees; the best of the blocks then meet for each query.
    """
    vectors, queries = vectors.where("vec_id IS NOT NULL"), queries.where("vec_id IS NOT NULL").distinct()
    blocks = -(-vectors.count() // BLOCK) or 1
    data = _blocks(vectors, blocks, "data")
    asked = _blocks(queries, -(-queries.count() // QUERY_BLOCK) or 1, "asked")
    asked = asked.withColumn("data", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                column = lambda name: batch[name][i].values.to_numpy(zero_copy_only=False)
                length = batch["length"][i].as_py()
                shape = lambda name: column(name).reshape(-1, length) if length else np.zeros((len(column(name.replace("vectors", "ids"))), 0))
                query, found, score = Search(
                    column("asked_ids"), shape("asked_vectors"), column("data_ids"), shape("data_vectors"), k
                ).run()
                yield pa.record_batch({"query_id": query, "vec_id": found, "score": score})

    best = asked.join(data, ["length", "data"]).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
