"""From raw documents to a training mix: five stages, each a job over all that the one before kept.

``STAGES`` lists the stages in order.  Each takes (spark, docs, source_dir), where ``docs`` has the
columns of the documents table and ``source_dir`` the tables with labels and benchmark items.  Rows
with NULLs, repeated rows and further columns pass through; an empty table gives an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.llm import decontaminate, line_dedup, mixing, quality, simhash
from emporium.llm.jobs import table
from emporium.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text scores as good quality; the classifier learns from the labelled ones."""
    model = quality.fit_on_labels(quality.with_statistics(docs), table(spark, source_dir, "labels"))
    return quality.keep_good(docs, model)


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    return line_dedup.without_common_lines(docs, min_docs=10, min_chars=1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.keep_clean(docs, table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), max_repeats=3)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix of the documents in ``source_dir``; each stage's result stays in the shared folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, source_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        written = f"{folder}/{number}-{name.lower().replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
