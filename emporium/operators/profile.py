"""Profiling: previews, per-column counts and value ranges.

Every profile reads its table once: all per-column counts of a table are one
aggregation, turned into rows afterwards with ``inline``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def preview(df: DataFrame, n: int | None = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows (all with ``n=None``); repeatable when ``order_by`` is given.

    With ``order_by`` the rows are sorted by those columns and then by every
    other column, ascending with NULLs first, so ties resolve the same way on
    every run.
    """
    if order_by is not None:
        keys = list(order_by) + [c for c in df.columns if c not in order_by]
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])
    return df if n is None else df.limit(n)


def _is_missing(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: table, 1-based position, name, type, non-NULL count and table rows."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f.name)).alias(f"__c{i}") for i, f in enumerate(fields)],
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"__c{i}").alias("non_null"),
                    F.col("__rows").alias("total_rows"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    return _union_all(parts)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: rows whose value is NULL, or NaN for floating-point columns."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(*[F.count_if(_is_missing(f)).alias(f"__c{i}") for i, f in enumerate(fields)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(f.name).alias("column_name"),
                    F.col(f"__c{i}").alias("null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    return _union_all(parts)


def row_counts(df: DataFrame, column: str) -> DataFrame:
    """All rows, and rows where ``column`` is set."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.col(column)).alias("rows_with_value"),
    )


def value_range(df: DataFrame, column: Column | str) -> DataFrame:
    """Earliest and latest value of a column, ignoring NULLs."""
    c = F.col(column) if isinstance(column, str) else column
    return df.agg(F.min(c).alias("earliest"), F.max(c).alias("latest"))


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
