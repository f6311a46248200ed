"""Surrogate keys numbered 1..n without funnelling rows through one task.

A global ``row_number()`` window moves every row into a single partition.
Instead the frame is checkpointed so its partitions are fixed, each row takes
its position inside its partition from ``monotonically_increasing_id`` and a
running total of the row counts per partition gives each partition's starting
offset.  These offsets, one row per partition, are joined.  The numbering is therefore a dense 1..n whatever the
partition count, and a lost executor re-reads the same checkpointed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir

_POSITION_BITS = 33


def surrogate_keys(df: DataFrame, name: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """Prepend a ``LongType`` column ``name`` holding distinct values 1..n.

    With ``order_by`` the numbers follow that order (ascending, NULLs first):
    a range-partitioned sort, so equal inputs get equal keys on every run and
    only rows identical in those columns can swap numbers.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    stable = df.checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    placed = stable.select(F.struct("*").alias("__row"), mid.alias("__id"))
    partition = F.shiftright("__id", _POSITION_BITS)
    sizes = stable.select(F.shiftright(mid, _POSITION_BITS).alias("__of")).groupBy("__of").count()
    before = F.sum("count").over(Window.orderBy("__of")) - F.col("count")
    # One row per partition, 16 bytes each: small enough to broadcast at any data size.
    offsets = F.broadcast(sizes.select("__of", before.alias("__before")))
    position = F.col("__id").bitwiseAND((1 << _POSITION_BITS) - 1)
    key = (F.col("__before") + position + 1).alias(name)
    return placed.join(offsets, partition == F.col("__of")).select(key, "__row.*")
