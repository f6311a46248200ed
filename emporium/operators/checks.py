"""Row-level data-quality checks.

Checks never change data.  They return offending rows, or keys with counts, so
a person or a later job can act on them.  A row whose predicate is NULL is not
returned, as in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with the count; NULLs form one group.

    The aggregation combines on the map side first, so a key held by a large
    share of the rows costs one partial count per task, not a hot partition.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def missing_required(df: DataFrame, columns: Sequence[str], label: str = "missing_column") -> DataFrame:
    """Each row once per required column it lacks, with that column's name.

    One scan: the ``IS NULL`` tests reach the Parquet reader, so only rows
    missing something are read on; each is exploded into one row per column
    name and the columns it does have are dropped, so a row missing two
    values appears twice.
    """
    any_missing = None
    for c in columns:
        term = F.col(c).isNull()
        any_missing = term if any_missing is None else (any_missing | term)
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    exploded = df.where(any_missing).select(*df.columns, F.explode(names).alias(label))
    return exploded.where(F.col(label).isNotNull())


def future_dates(df: DataFrame, column, as_of=None) -> DataFrame:
    """Rows whose time is at or after ``as_of`` (default: the current local time)."""
    c = F.col(column) if isinstance(column, str) else column
    limit = F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return df.where(c >= limit)


def nonpositive_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is zero or less; NULLs do not qualify alone."""
    cond = None
    for c in columns:
        term = F.col(c) <= 0
        cond = term if cond is None else (cond | term)
    return df.where(cond)
