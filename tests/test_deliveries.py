"""Spelling groups and drift against plain Python, and hand-made rows."""

from __future__ import annotations

import bisect
import math
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from emporium.jobs import deliveries
from emporium.operators.drift import drift
from emporium.operators.spelling import standard_names
from emporium.sources.raw import NEXT_TABLES, read_raw
from tests.compare import data_dir


def neighbours(name, names):
    letters = {c for other in names for c in other}
    near = {name[:n] + name[n + 1 :] for n in range(len(name))}
    near |= {name[:n] + c + name[n + k :] for n in range(len(name) + 1) for c in letters for k in (0, 1)}
    return (near & names) - {name}


def by_pointers(counts):
    """Standard name of each of one place's names."""
    rank = lambda name: (-counts[name], name)
    to = {name: min([name, *neighbours(name, set(counts))], key=rank) for name in counts}
    for name in to:
        while to[name] != to[to[name]]:
            to[name] = to[to[name]]
    return to


def test_spelling_groups_of_odd_addresses(spark):
    source, counts = data_dir("odd"), {}
    for table, prefix in (("raw_customers", "customer_"), ("raw_sellers", "seller_"), ("raw_geolocation", "geolocation_"), ("typed_addresses", "")):
        rows = pd.read_parquet(f"{source}/{table}.parquet")[[f"{prefix}city", f"{prefix}state"]].dropna()
        for city, state in rows.itertuples(index=False):
            name = "".join(c for c in unicodedata.normalize("NFD", city) if not unicodedata.combining(c)).lower()
            counts.setdefault(state.strip().upper(), Counter())[" ".join(name.split())] += 1
    expected = {(state, name, own[name], standard) for state, own in counts.items() for name, standard in by_pointers(own).items()}
    got = deliveries.city_spelling_groups(spark, source).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def test_short_names_and_chains(spark):
    counts = {"": 1, "a": 5, "b": 5, "ab": 7, "abc": 2, "abcd": 1, "abcde": 1, "aab": 1, "ba": 1, "é": 3, "zzz": 9, "zz": 9}
    rows = spark.createDataFrame([(place, name, n) for place in ("X", "Y") for name, n in counts.items()], "place string, name string, row_count long")
    got = {(r["place"], r["name"]): r["standard_name"] for r in standard_names(rows).collect()}
    assert got == {(place, name): to for place in ("X", "Y") for name, to in by_pointers(counts).items()}


def expected_drift(before, now):
    share_missing = lambda values: sum(v is None for v in values) / len(values)
    a, b = (sorted(v for v in side if v is not None) for side in (before, now))
    gap = max((abs(bisect.bisect_right(a, v) / len(a) - bisect.bisect_right(b, v) / len(b)) for v in {*a, *b}), default=None) if a and b else None
    chance = lambda n, m: 1.63 * math.sqrt((n + m) / (n * m))
    missing = share_missing(before), share_missing(now)
    differs = gap is not None and gap > chance(len(a), len(b)) or abs(missing[0] - missing[1]) > chance(len(before), len(now))
    return gap, *missing, differs


@pytest.mark.parametrize("folder,coalesce", [("odd", "true"), ("sf0.001", "false")])
def test_drift_of_feeds(spark, folder, coalesce):
    source, expected = data_dir(folder), {}
    for table in NEXT_TABLES:
        sides = [read_raw(spark, source, t).collect() for t in (table.replace("next_", "raw_"), table)]
        for name in read_raw(spark, source, table).columns:
            expected[table.removeprefix("next_"), name] = expected_drift(*([r[name] for r in side] for side in sides))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = {tuple(r)[:2]: tuple(r)[2:] for r in deliveries.delivery_drift(spark, source).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got.keys() == expected.keys()
    for column, want in expected.items():
        assert got[column] == pytest.approx(want, abs=1e-12), column


def test_drift_without_values(spark):
    some = spark.createDataFrame([(1, "a"), (2, None)], "n long, t string")
    none = spark.createDataFrame([(None, None)] * 9, "n long, t string")
    got = {r["column_name"]: tuple(r)[2:] for r in drift({"x": (some, none), "y": (some, some.limit(0))}).where("table_name = 'x'").collect()}
    assert got == {"n": (None, 0.0, 1.0, False), "t": (None, 0.5, 1.0, False)}
    empty = drift({"y": (some, some.limit(0))}).where("column_name = 'n'").head()
    assert tuple(empty)[2:] == (None, 0.0, None, False)


def test_drift_sorts_counts_without_their_values(spark):
    feed = spark.createDataFrame([(1, "a"), (2, None)], "n long, t string")
    plan = drift({"x": (feed, feed)})._jdf.queryExecution().optimizedPlan().toString()
    running = [line for line in plan.splitlines() if "windowspecdefinition(__slice" in line]
    assert len(running) == 1, plan
    assert "__place" in running[0] and "text" not in running[0]
