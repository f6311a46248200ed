"""Approximate reports stay within their error bounds of exact brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from emporium.jobs import analytics
from emporium.plans import silver
from emporium.sources.raw import RawTables
from tests.compare import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_buyers_within_five_percent(spark, folder):
    src = data_dir(folder)
    got = {r[0]: r[1] for r in analytics.approx_distinct_buyers_by_state(spark, src).collect()}
    customers = silver.clean_customers(RawTables(spark, src).customers)
    exact = {
        r[0]: r[1]
        for r in customers.groupBy("customer_state").agg(F.countDistinct("customer_unique_id")).collect()
    }
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n, (state, got[state], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_products_per_seller(spark, folder):
    src = data_dir(folder)
    got = {r[0]: r[1] for r in analytics.approx_distinct_products_per_seller(spark, src).collect()}
    lines = silver.consolidate_lines(RawTables(spark, src).order_items)
    exact = {r[0]: r[1] for r in lines.groupBy("seller_id").agg(F.countDistinct("product_id")).collect()}
    assert set(got) == set(exact)
    for seller, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(got[seller] - n) <= allowed, (seller, got[seller], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_quantiles_rank_error(spark, folder):
    src = data_dir(folder)
    got = analytics.approx_delivery_days_quantiles(spark, src).toPandas().set_index("purchase_year")
    orders = silver.clean_orders(RawTables(spark, src).orders).toPandas()
    orders = orders.dropna(subset=["order_purchase_timestamp", "order_delivered_customer_date"])
    orders["days"] = (
        orders["order_delivered_customer_date"] - orders["order_purchase_timestamp"]
    ).dt.total_seconds() / 86400
    orders["year"] = orders["order_purchase_timestamp"].dt.year
    assert set(got.index) == set(orders["year"])
    for year, grp in orders.groupby("year"):
        values = sorted(grp["days"])
        n = len(values)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got.loc[year, col]
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, (year, col, v)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (year, col, v)


def test_heavy_hitters_thresholds(spark):
    src = data_dir("sf0.01")
    got = {r[0]: r[1] for r in analytics.heavy_hitter_products(spark, src).collect()}
    lines = silver.consolidate_lines(RawTables(spark, src).order_items).toPandas()
    total = lines["quantity"].sum()
    units = lines.dropna(subset=["product_id"]).groupby("product_id")["quantity"].sum()
    must = set(units[units >= 0.005 * total].index)
    never = set(units[units < 0.004 * total].index)
    assert must <= set(got) and not (never & set(got))
    for pid, u in got.items():
        assert abs(u - units[pid]) <= 0.001 * total
    assert isinstance(total, (int,)) or pd.api.types.is_integer(total)
