"""Every job with an expected-result statement returns exactly the rows DuckDB computes from the same files."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import emporium.jobs
from emporium.jobs.expected import expected_sql
from tests.compare import assert_same_rows, data_dir


def _job(name: str):
    for mod in pkgutil.iter_modules(emporium.jobs.__path__):
        module = importlib.import_module(f"emporium.jobs.{mod.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", ["consolidate_order_items", "clean_payments"])
def test_surrogate_keys_match_across_many_partitions(spark, name):
    source = data_dir("sf0.01")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _job(name)(spark, source)
        assert df.rdd.getNumPartitions() > 1
        assert_same_rows(df, source, expected_sql(name))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
