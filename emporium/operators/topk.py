"""Top-k reports.

``top_n_per_group`` filters a ``row_number`` window; Spark plans that filter as
a group limit applied on the map side before the shuffle, so each task sends
at most ``n`` rows per group even when one group is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_name: str = "rank"
) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` keeps only ``n`` rows per task before the final
    merge; the rank is numbered over those ``n`` rows alone.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w))
