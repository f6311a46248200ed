"""Keyed merges: the last arriving version of each key wins.

``latest_by_key`` is an aggregation (``max_by`` over an arrival-order
struct), so it combines on the map side and a key with very many versions is
reduced in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the ``columns`` of its row that comes last in ``order``.

    Ties in ``order`` between rows that differ would make the choice
    arbitrary; ``order`` must therefore identify each row's arrival.
    """
    values = [c for c in columns if c != key]
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*order)).alias("__latest"))
    )
    return picked.select(*[F.col(key) if c == key else F.col(f"__latest.{c}").alias(c) for c in columns])
