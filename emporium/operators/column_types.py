"""Types for text columns that nobody declared, found from all of their values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.times import parse_time

# Numbers as people write them: zeros in front, as in postal codes, make a value text.
INTEGER = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
#: Types from the narrowest to the widest; a column gets the first that all of its values fit.
KINDS = ("integer", "decimal", "boolean", "date", "timestamp", "text")
MOST_DIGITS = 38


@dataclass(frozen=True)
class ColumnType:
    kind: str
    storage: T.DataType


def _fits(value: Column, kind: str) -> Column:
    if kind == "integer":
        return value.rlike(INTEGER) & value.try_cast("long").isNotNull()
    if kind == "decimal":
        return value.rlike(DECIMAL)
    if kind == "boolean":
        return F.lower(value).isin("true", "false")
    if kind == "date":
        return value.rlike(DATE) & value.try_cast("date").isNotNull()
    return parse_time(value).isNotNull()


def find_types(df: DataFrame) -> dict[str, ColumnType]:
    """The type of each text column of ``df``, NULLs left out; a column without values is text.

    Tasks note for their own rows which types still fit, and the notes merge into one row, so the
    table is read once and every value counts.  Decimals get as many digits as the longest needs, or
    become doubles if those are more than 38.
    """
    aggregates = []
    for n, name in enumerate(df.columns):
        value = F.col(f"`{name}`")
        aggregates += [F.bool_and(F.when(value.isNotNull(), _fits(value, kind))).alias(f"{kind}{n}") for kind in KINDS[:-1]]
        whole, part = F.regexp_replace(value, r"^-|\..*", ""), F.regexp_extract(value, r"\.(.*)", 1)
        aggregates += [F.max(F.length(whole)).alias(f"whole{n}"), F.max(F.length(part)).alias(f"part{n}")]
    seen = df.agg(*aggregates).head() if aggregates else {}
    found = {}
    for n, name in enumerate(df.columns):
        kind = next((k for k in KINDS[:-1] if seen[f"{k}{n}"]), "text")
        storage = {"integer": T.LongType(), "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampNTZType()}.get(kind, T.StringType())
        if kind == "decimal":
            digits = seen[f"whole{n}"] + seen[f"part{n}"]
            storage = T.DecimalType(digits, seen[f"part{n}"]) if digits <= MOST_DIGITS else T.DoubleType()
        found[name] = ColumnType(kind, storage)
    return found


def with_types(df: DataFrame, types: Mapping[str, ColumnType]) -> DataFrame:
    """``df`` with each text column as the type found for it."""
    return df.select(*[F.col(f"`{name}`").cast(types[name].storage).alias(name) if name in types else F.col(f"`{name}`") for name in df.columns])


def type_report(text: DataFrame, types: Mapping[str, ColumnType]) -> DataFrame:
    """Per column of ``text``: ``column_name``, ``position``, ``data_type``, ``missing``, ``records`` and ``distinct_values``.

    Values count as equal if they are equal as the column's type.  All columns are counted at once:
    distinct values meet by column and value.
    """

    def plain(name: str) -> Column:
        value, kind = F.col(f"`{name}`"), types[name].kind
        if kind == "decimal":  # without the zeros at its end, and without the sign of a zero
            short = F.regexp_replace(value, r"(\.[0-9]*?)0+\z", "$1")
            return F.regexp_replace(F.regexp_replace(short, r"\.\z", ""), r"^-0\z", "0")
        return value if kind == "text" else value.cast(types[name].storage).cast("string")

    value = F.posexplode(F.array(*[plain(c) for c in text.columns])).alias("at", "value")
    counts = text.select(value).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = counts.groupBy("at").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"), F.sum("n").alias("records"), F.count("value").alias("distinct_values")
    )
    rows = [(n, name, n + 1, types[name].kind) for n, name in enumerate(text.columns)]
    columns = text.sparkSession.createDataFrame(rows, "at int, column_name string, position int, data_type string")
    counted = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return columns.join(per_column, "at", "left").select("column_name", "position", "data_type", *map(counted, ("missing", "records", "distinct_values")))
