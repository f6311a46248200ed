"""Table constraints as Spark jobs that return their violations.

Spark's built-in catalog does not enforce primary keys, uniqueness, foreign
keys, check constraints or declared lengths on file tables, so each rule is a
DataFrame job.  All of them are aggregations or anti joins that scale with the
data; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import normalised, text_length
from emporium.functions.times import parse_time


def key_violations(df: DataFrame, key: str, count_name: str = "row_count") -> DataFrame:
    """Key values that are NULL (always reported) or held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(key).isNull() | (F.col(count_name) > 1))


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """``table_name``, ``key_value`` (as text) and ``row_count`` per violating key."""
    return key_violations(df, key).select(
        F.lit(table_name).alias("table_name"),
        F.col(key).cast("string").alias("key_value"),
        F.col("row_count"),
    )


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, relation: str
) -> DataFrame:
    """One row per child row whose non-NULL key has no parent; NULL keys pass.

    A left anti join: both sides shuffle on the key, and adaptive execution
    splits a child partition that one hot key has made too large.  It can do so
    only if ``parent`` has plain rows: an aggregate would need its keys whole.
    """
    return _orphans(child, parent, child_key, parent_key).select(
        F.lit(relation).alias("relation"), F.col(child_key).cast("string").alias("key_value")
    )


def count_key_failures(
    parent: DataFrame, key: str | Mapping[str, Sequence[int]], children: Sequence[DataFrame] = ()
) -> DataFrame:
    """How many violations a key has: one row with an array, ``violations``.

    Its first entry counts the keys that ``key_violations`` has for ``parent``, the next ones the
    rows that ``foreign_key_violations`` has for each of ``children``, whose column has the same name.

    Several keys are counted together if ``key`` maps each to its frames, by their places among
    ``parent`` and ``children``: first the one that it is the key of, then those that refer to it.
    There is then a row for each key that any row has, with its name as ``key``.

    All frames are read once and grouped together, so each sends a key once per task, also a hot one.
    Keys are only compared, so digests may stand for long ones.
    """
    frames = [parent, *children]
    together = not isinstance(key, str)
    places = key if together else {key: range(len(frames))}
    names = list(places)

    def keys(place: int, df: DataFrame) -> DataFrame:
        uses = [(n, name, list(places[name]).index(place)) for n, name in enumerate(names) if place in places[name]]
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("of"), F.lit(frame).alias("frame"), F.col(name).alias("key")) for n, name, frame in uses]))
        )

    width = range(max(map(len, places.values())))
    rows = [F.count_if(F.col("frame") == i).alias(f"rows_{i}") for i in width]
    per_key = reduce(DataFrame.union, [keys(i, df) for i, df in enumerate(frames)]).groupBy("of", "key").agg(*rows)
    set_, held = F.col("key").isNotNull(), F.col("rows_0")
    broken = F.count_if((held > 1) | (~set_ & (held > 0)))
    orphans = [F.sum(F.when(set_ & (held == 0), F.col(f"rows_{i}"))) for i in width[1:]]
    violations = F.array(broken, *[F.coalesce(n, F.lit(0)) for n in orphans]).alias("violations")
    if not together:
        return per_key.agg(violations)
    return per_key.groupBy("of").agg(violations).select(F.array(*map(F.lit, names))[F.col("of")].alias("key"), "violations")


def count_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """``violations``: how many rows ``foreign_key_violations`` has."""
    counts = count_key_failures(parent, parent_key, [child.select(F.col(child_key).alias(parent_key))])
    return counts.select(F.col("violations")[1].alias("violations"))


def _orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    return child.where(F.col(child_key).isNotNull()).join(
        keys, F.col(child_key) == F.col("__parent_key"), "left_anti"
    )


def outside_domain(column: str, allowed: Iterable[str]) -> Column:
    """Predicate: a set value is none of ``allowed``, compared lower-cased without trailing spaces."""
    return F.col(column).isNotNull() & ~normalised(column).isin([a.lower() for a in allowed])


def domain_violations(
    df: DataFrame, column: str, allowed: Iterable[str], table_name: str
) -> DataFrame:
    """Values outside ``allowed`` after lower-casing and trailing-space removal; NULL passes."""
    bad = df.where(outside_domain(column, allowed))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("value"),
    )


def check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is false; a NULL outcome passes, as in a CHECK constraint."""
    return df.where(~condition)


def count_rule_failures(df: DataFrame, rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count failing rows of several rules in one scan of ``df``.

    ``rules`` holds ``(table_name, column_name, failing_predicate)``.  Returns
    ``table_name``, ``column_name`` and ``row_count`` for rules with at least
    one failing row.
    """
    if not rules:
        raise ValueError("no rules to count")
    counts = df.agg(*[F.count_if(pred).alias(f"__r{i}") for i, (_, _, pred) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"__r{i}").alias("row_count"),
            )
            for i, (t, c, _) in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows)).where(F.col("row_count") > 0)


INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def does_not_fit(column: str, declared: str) -> Column:
    """Predicate: the raw value of ``column`` would not fit the declared SQL type.

    ``varchar(n)`` / ``char(n)``: longer than n code points after trailing
    spaces are removed.  ``decimal(p,s)``: absolute value of 10^(p-s) or more.
    ``int``: outside the 32-bit range.  ``datetime``: set but not a valid
    ``yyyy-MM-dd HH:mm:ss`` time.  NULL always fits.
    """
    c = F.col(column)
    kind = declared.strip().lower()
    text = re.fullmatch(r"n?(?:var)?char\((\d+)\)", kind)
    if text:
        return text_length(column) > int(text.group(1))
    dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind)
    if dec:
        return F.abs(c) >= F.lit(10 ** (int(dec.group(1)) - int(dec.group(2))))
    if kind == "int":
        return (c >= F.lit(INT_MAX + 1)) | (c <= F.lit(INT_MIN - 1))
    if kind in ("datetime", "datetime2", "timestamp"):
        return c.isNotNull() & parse_time(c).isNull()
    raise ValueError(f"no fit rule for declared type {declared!r}")


def type_violations(df: DataFrame, contract: Sequence[tuple[str, str, str]], table_name: str) -> DataFrame:
    """Count raw values of ``df`` that would not fit their declared column types, in one scan.

    ``contract`` holds ``(column, declared type, source column of df)``.
    Returns ``table_name``, ``column_name``, ``row_count`` for columns with
    at least one failing row.
    """
    return count_rule_failures(
        df, [(table_name, column, does_not_fit(source, declared)) for column, declared, source in contract]
    )
