"""CSV exports without declared types against Python's own CSV reader."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from decimal import Decimal

import pandas as pd
import pytest

from emporium.jobs.exports import untyped_csv_load
from emporium.jobs.warehouse import default_warehouse
from emporium.operators.column_types import find_types, with_types
from emporium.sources.csv import MISSING_TOKENS, csv_scan
from tests.compare import data_dir


def _parsed(kind, text):
    """``text`` as a value of the kind; raises ValueError if it is none."""
    if kind in ("integer", "decimal"):
        if not re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", text, re.ASCII) or kind == "integer" and ("." in text or abs(int(text)) >= 2**63):
            raise ValueError
        return Decimal(text)
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower()) if text.lower() in ("true", "false") else int("none")
    shape, size = ("%Y-%m-%d", 10) if kind == "date" else ("%Y-%m-%d %H:%M:%S", 19)
    if len(text) != size:
        raise ValueError
    return dt.datetime.strptime(text, shape)


def _type(values):
    for kind in ("integer", "decimal", "boolean", "date", "timestamp"):
        try:
            if values:
                return kind, {_parsed(kind, v) for v in values}
        except ValueError:
            pass
    return "text", set(values)


def _expected(source):
    lines = pd.read_parquet(f"{source}/csv_exports.parquet").sort_values("line_no")
    feeds = {}
    for (feed, _), rows in lines.groupby(["feed", "file_name"]):
        header, *records = [r for r in csv.reader(io.StringIO("\n".join(rows["line"]).removeprefix("\ufeff"), newline="")) if r]
        feeds.setdefault(feed, ([h.strip() for h in header], []))[1].extend(records)
    for feed, (header, records) in feeds.items():
        for n, name in enumerate(header):
            values = [r[n] for r in records if r[n] not in MISSING_TOKENS]
            kind, distinct = _type(values)
            yield feed, name, n + 1, kind, len(records) - len(values), len(records), len(distinct)


@pytest.mark.parametrize("folder,coalesce", [("odd", "true"), ("sf0.001", "false")])
def test_equals_plain_reader(spark, folder, coalesce):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = untyped_csv_load(spark, data_dir(folder))
        assert sorted(map(tuple, got.collect())) == sorted(_expected(data_dir(folder)))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    wh = default_warehouse(spark)
    for feed, rows in {r["feed"]: r["records"] for r in got.collect()}.items():
        stored = wh.table("bronze", feed)
        assert stored.count() == rows
        kinds = {r["column_name"]: r["data_type"] for r in got.where(got.feed == feed).collect()}
        assert {f.name: f.dataType.typeName() for f in stored.schema} == {
            c: {"integer": "long", "text": "string", "timestamp": "timestamp_ntz"}.get(k, k) for c, k in kinds.items()
        }


def test_types_of_odd_values(spark):
    columns = {
        "gaps": ["1", None, "-3"],
        "codes": ["007", "12", "3"],
        "great": ["9223372036854775808", "1", "0"],
        "huge": ["1" * 39, "0.5", None],
        "half": ["0.50", "7", "-12.125"],
        "days": ["2022-02-28", "2022-12-31", None],
        "no_days": ["2022-02-30", "2022-12-31", None],
        "nothing": [None, None, None],
        "spaced": [" 1", "2", "3"],
    }
    text = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    types = {c: t.storage.simpleString() for c, t in find_types(text).items()}
    assert list(types.values()) == ["bigint", "string", "decimal(19,0)", "double", "decimal(5,3)", "date", "string", "string", "string"]
    assert with_types(text, find_types(text)).where("half = 0.5").count() == 1


def test_scan_without_a_schema_finds_types(spark, tmp_path):
    (tmp_path / "stock.csv").write_text(" id ,left,weight\n01,2,NA\n02,,1.5\n")  # invented stock list
    rows = csv_scan(spark, str(tmp_path / "stock.csv")).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("01", 2, None), ("02", None, Decimal("1.5"))]
