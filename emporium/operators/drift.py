"""Comparison of how the columns of two tables are distributed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.running import Slices

#: Greatest difference of two samples that chance explains in 99 of 100 cases, at sample sizes of 1.
CRITICAL = 1.63


def drift(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per column of each pair of tables (before, now), whether its values or NULLs are distributed differently.

    ``value_gap`` is the two-sample Kolmogorov-Smirnov distance: the greatest difference, over all
    values, between the shares of values up to it; NULL if a table has none.  Text goes by code point,
    numbers by size as doubles.  ``missing_before`` and ``missing_now`` are shares of NULLs, NULL for a
    table without rows.  ``differs`` tells whether either difference is more than chance explains.

    Each table is read once and reduced to counts per value before anything is sorted, and the
    values of a long column are summed up over several tasks.  Until the end a number stands for each
    column, as every value in memory would carry the names.
    """
    names = list(dict.fromkeys((table, name) for table, pair in tables.items() for df in pair for name in df.columns))

    def cells(table: str, df: DataFrame, now: bool) -> DataFrame:
        def cell(f: T.StructField):
            number = isinstance(f.dataType, T.NumericType)
            value = F.col(f.name)
            return F.struct(
                F.lit(names.index((table, f.name))).alias("column"),
                (value.cast("double") if number else F.lit(None).cast("double")).alias("number"),
                (F.lit(None).cast("string") if number else value.cast("string")).alias("text"),
            )

        side = lambda own: F.lit(int(own)).cast("long")
        return df.select(F.inline(F.array(*map(cell, df.schema))), side(not now).alias("before"), side(now).alias("now"))

    stacked = reduce(DataFrame.unionByName, [cells(t, df, bool(n)) for t, pair in tables.items() for n, df in enumerate(pair)])
    per_value = stacked.groupBy("column", "number", "text").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    per_value = per_value.withColumn("found", F.col("number").isNotNull() | F.col("text").isNotNull())
    slices = Slices.of(per_value, ["column"], ["number", "text"], keep_order=False)
    found = lambda side: F.when(F.col("found"), F.col(side)).otherwise(0)
    total = {"before_values": found("before"), "now_values": found("now"), "before_rows": F.col("before"), "now_rows": F.col("now")}
    totals = slices.result().groupBy("column").agg(*[F.sum(of).alias(name) for name, of in total.items()])
    counted = slices.sums("before_so_far", found("before"), now_so_far=found("now")).result()
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    gap = F.abs(share("before_so_far", "before_values") - share("now_so_far", "now_values"))
    gaps = counted.join(F.broadcast(totals), "column").groupBy("column").agg(F.max(gap).alias("value_gap"))  # a row for each column
    chance = lambda n, m: CRITICAL * F.sqrt(F.try_divide(F.col(n) + F.col(m), F.col(n) * F.col(m)))
    compared = totals.join(gaps, "column", "left").withColumns({f"missing_{s}": 1 - share(f"{s}_values", f"{s}_rows") for s in ("before", "now")})
    values_differ = F.col("value_gap") > chance("before_values", "now_values")
    missing_differ = F.abs(F.col("missing_before") - F.col("missing_now")) > chance("before_rows", "now_rows")
    never = lambda condition: F.coalesce(condition, F.lit(False))
    name = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in names])[F.col("column")]
    return compared.select(name["table_name"].alias("table_name"), name["column_name"].alias("column_name"), "value_gap", "missing_before", "missing_now", (never(values_differ) | never(missing_differ)).alias("differs"))
