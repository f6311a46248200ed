"""Seller reports when products and sellers are spread over many slices, and on hand-made rows."""

from __future__ import annotations

import pytest

from emporium.jobs import sellers
from emporium.jobs.expected import expected_sql
from emporium.operators.nearest import nearest
from emporium.plans import sellers as S
from tests.compare import assert_same_rows, data_dir


@pytest.mark.parametrize("name", ["competitor_price_as_of", "open_orders_peak"])
def test_same_rows_over_many_slices(spark, name):
    saved = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        source = data_dir("sf0.001")
        assert_same_rows(getattr(sellers, name)(spark, source), source, expected_sql(name))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", saved)


def test_competitors_by_hand(spark):
    # Seller a alone sells on days 2 and 3, after b and c on day 1.
    lines = [(1, "o1", "p", "b", "5"), (2, "o1", "p", "c", "4"), (3, "o2", "p", "a", "9"), (4, "o3", "p", "a", "8"), (5, "o4", "p", "a", None), (6, "o4", "p", "c", "0"), (7, "o9", "p", "a", "1"), (8, "o1", None, "a", "1")]
    lines = spark.createDataFrame(lines, "order_item_pk long, order_id string, product_id string, seller_id string, price string")
    orders = spark.sql("SELECT concat('o', d) AS order_id, cast(concat('2022-01-0', d) AS timestamp_ntz) AS order_purchase_timestamp FROM (SELECT explode(sequence(1, 4)) AS d)")
    rows = S.competitor_price_as_of(lines.withColumn("price", lines.price.cast("decimal(10,2)")), orders).collect()
    got = {r["order_item_pk"]: r["competitor_seller_id"] and (r["competitor_seller_id"], float(r["competitor_price"]), r["competitor_sold_at"].day) for r in rows}
    assert got == {1: None, 2: None, 3: ("c", 4, 1), 4: ("c", 4, 1), 5: ("c", 4, 1), 6: ("a", 8, 3), 7: None, 8: None}


def test_far_places_and_ties(spark):
    places = spark.createDataFrame([("here", 0.0, 0.0), ("pole", -90.0, 10.0)], "name string, lat double, lng double")
    others = [("b", 0.0, 1.0), ("a", 0.0, -1.0), ("same", 0.0, 0.0), ("far", 0.0, 180.0)]
    found = nearest(places, spark.createDataFrame(others, "name string, lat double, lng double"), 3).collect()
    got = {(r["place"], r["nearness"]): r["other"] for r in found}
    assert [got["here", n] for n in (1, 2, 3)] == ["same", "a", "b"]
    assert len(got) == 6
    assert nearest(places, spark.createDataFrame(others[:1], "name string, lat double, lng double"), 3).count() == 2
    assert nearest(places, spark.createDataFrame([], "name string, lat double, lng double"), 3).count() == 0
