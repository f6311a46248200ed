"""Column expressions and row identity shared by the corpus operators."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A hash that tells apart rows that share an id but not a text; never NULL."""
    return F.xxhash64(text.isNull(), text)


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner", on: Sequence[str] = ()) -> DataFrame:
    """Join on ``doc_id`` (NULL equals NULL), ``text_key`` and the columns ``on``, which the result has once."""
    keys = {name: f"__{name}" for name in ("doc_id", "text_key", *on)}
    same = [F.col(name).eqNullSafe(F.col(other)) for name, other in keys.items()]
    return left.join(right.withColumnsRenamed(keys), same, how).drop(*keys.values())


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, but as Parquet, which takes less room and lets readers pick columns."""
    folder = f"{checkpoint_dir(df.sparkSession)}/written-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files behind written results now rather than at its next garbage collection.

    Spark removes them once the driver has collected the frames that read them, which may be long
    after the disks of the executors are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
