"""Helpers to compare a Spark result with DuckDB statements over the same parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from emporium.sources.raw import NEXT_TABLES, RAW_TABLES


def data_dir(name: str) -> str:
    """Folder ``name`` (``sf0.001``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*RAW_TABLES, *NEXT_TABLES):
        path = os.path.join(source_dir, f"{t}.parquet").replace("'", "''")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as a multiset, columns by position and name."""
    names, expected = duckdb_rows(source_dir, sql)
    assert [n.lower() for n in names] == [c.lower() for c in spark_df.columns], (names, spark_df.columns)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(want.values())
