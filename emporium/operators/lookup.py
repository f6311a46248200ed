"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(lookup)`` when it has at most ``max_rows`` rows, else ``lookup`` as is.

    The check reads at most ``max_rows + 1`` rows.  Above the limit the join
    falls back to a shuffle join, which adaptive execution may still turn into
    a broadcast when the runtime size allows.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup
