"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.columns import checkpointed, join_documents, text_key, word_count

#: Slices of one source's shuffled documents whose running totals are taken apart.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Per source: ``source``, ``source_size`` and ``target`` words.

    Sources in code-point order, NULL last, take the weights in turn and share the words of all
    sources.  A target stops at ``max_repeats`` times its source's size; what is over is shared
    again by weight among the others.  With caps c and weights w that is min(c, level * w), where
    the level is the largest (total - caps so far) / (weights left) over the sources by c / w.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How often each document enters a mix whose sources come near their target words.

    Documents are shuffled by hash.  Each copy gets a virtual finish time: the words of its source
    up to and including it, divided by the source's target.  The targets add up to the budget, the
    words of all sources, so it is spent at time 1, where the order of these times is cut.  A copy
    that is under way then enters if half of it or more fits, so each source comes within half a
    document of its target.  Returns, per row of ``docs``, ``doc_id``,
    ``text_key``, ``source``, ``size`` and ``source_size`` in words, ``target``, ``copies`` and
    ``finish``, the times of the copies that enter.

    NULL and empty texts have no words and never enter.  NULL is a source of its own.  Repeated
    rows each count.  The outcome depends only on the rows and ``seed``.
    """
    key = text_key(F.col("text"))
    sized = docs.select("doc_id", key.alias("text_key"), "source", word_count(F.col("text")).alias("size"))
    return _schedule(sized.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "text_key")), weights, max_repeats)


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, one for each copy that enters, sorted by finish time."""
    again = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("source")).alias("again")
    planned = mix(docs, weights, max_repeats, seed)
    planned = planned.select("doc_id", "text_key", again, "finish").where(F.size("finish") > 0)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", text_key(F.col("text")).alias("text_key"))
    rows = rows.select("row", "doc_id", "text_key", again)
    copies = join_documents(rows, planned, on=["again"])
    copies = copies.select("row", F.explode("finish").alias("at"))
    return copies.repartitionByRange("at").sortWithinPartitions("at").select("row.*")


def _schedule(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    sized = checkpointed(sized.withColumn("slice", F.shiftrightunsigned("shuffle", 64 - SLICE_BITS)))
    targets = source_targets(sized, weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    slices = slices.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("of_slice"), "before", "source_size", "target")
    within = Window.partitionBy("source", "slice").orderBy("shuffle", "size").rowsBetween(Window.unboundedPreceding, 0)
    queue = (
        sized.withColumn("within", F.sum("size").over(within))
        .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")))
        .withColumn("upto", F.col("before") + F.col("within"))
        .withColumn(
            "finish",
            F.when(
                (F.col("size") > 0) & (F.col("target") > 0),
                F.transform(
                    F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                    lambda turn: (turn * F.col("source_size") + F.col("upto")) / F.col("target"),
                ),
            ).otherwise(F.array().cast("array<double>")),
        )
        .select("doc_id", "text_key", "source", "size", "source_size", "target", "finish")
    )
    fits = lambda at: at - F.col("size") / (2 * F.col("target")) <= 1
    return queue.withColumn("finish", F.filter("finish", fits)).withColumn("copies", F.size("finish").cast("long"))
