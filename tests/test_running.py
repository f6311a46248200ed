"""Running totals equal plain Python, also for a key that fills several slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emporium.operators.running import Slices


@pytest.fixture(params=[1, 3, 16])
def partitions(spark, request):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_sums_and_last_values(spark, partitions):
    rng = random.Random(partitions)
    keys = ["hot"] * 6 + [None, "a", "b", "z"]
    rows = [(rng.choice(keys), "x", n, rng.choice([None, 1, 2, 5])) for n in rng.sample(range(1000), 400)]
    slices = Slices.of(spark.createDataFrame(rows, "key string, other string, n int, value int").repartition(4), ["key", "other"], ["n"])
    slices = slices.sums("sum", F.col("value")).sums("sum_before", F.col("value"), inclusive=False)
    slices = slices.last("last", F.col("value")).last("last_before", F.col("value"), inclusive=False)
    got = {(r["key"], r["n"]): tuple(r)[4:] for r in slices.result().collect()}
    assert len(got) == len(rows)
    for key in set(keys):
        total, last = 0, None
        for _, _, n, value in sorted((r for r in rows if r[0] == key), key=lambda r: r[2]):
            after = total + (value or 0), value if value is not None else last
            assert got[key, n] == (after[0], total, after[1], last)
            total, last = after
    if partitions == 16:
        hot = slices.rows.where("key = 'hot'").groupBy("__slice").count().collect()
        assert len(hot) > 4 and max(r["count"] for r in hot) < len(rows) // 4


def test_sums_by_place(spark, partitions):
    rng = random.Random(partitions)
    rows = [(key, n, rng.choice([None, 1, 2, 5])) for key in (None, "a", "b") for n in [None, *rng.sample(range(900), 90)]]
    slices = Slices.of(spark.createDataFrame(rows, "key string, n int, value int").repartition(4), ["key"], ["n"], keep_order=False)
    result = slices.sums("sum", F.col("value"), rows_so_far=F.lit(1)).result()
    assert result.columns == ["key", "value", "sum", "rows_so_far"]
    expected = []
    for key in (None, "a", "b"):
        total = 0
        for i, (_, _, value) in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: -1 if r[1] is None else r[1])):
            total += value or 0
            expected.append((key, value, total, i + 1))
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    nothing = spark.createDataFrame([], "key string, n int")
    assert Slices.of(nothing, ["key"], ["n"]).sums("s", F.col("n")).result().collect() == []
