"""Reports on hand-made rows, and changes of order facts over repeated and interrupted deliveries."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from emporium.operators.changes import changes
from emporium.plans import reports as R
from emporium.plans import reviews
from emporium.plans import warehouse as W
from emporium.sources.catalog import Warehouse
from tests.compare import data_dir


def test_stays_of_a_person_who_moves_back(spark):
    orders = spark.sql("SELECT * FROM VALUES ('c1', 1), ('c2', 2), ('c3', 3), ('c1', 4), ('c1', 4), ('c2', 4), ('c4', 5), ('c1', NULL) AS t(customer_id, day)")
    orders = orders.selectExpr("customer_id", "cast(date_add(date '2022-01-01', day) AS timestamp_ntz) AS order_purchase_timestamp")
    customers = [("c1", "p", "01000"), ("c1", "p", "01000"), ("c2", "p", "01000"), ("c3", "p", "02000"), ("c4", "p", None), ("c4", None, "03000")]
    customers = spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string")
    stays = R.person_address_history(orders, customers).orderBy("version").collect()
    day = lambda t: t and t.day - 1
    assert [(r["version"], r["customer_zip_code_prefix"], day(r["valid_from"]), day(r["valid_to"]), r["is_current"]) for r in stays] == [
        (1, "01000", 1, 3, False),
        (2, "02000", 3, 4, False),
        (3, "01000", 4, None, True),
    ]


def test_cube_tells_totals_from_unknown_values(spark):
    lines = [("o1", "b1", "2022-01-05", "toys", "SP", 2, "10"), ("o1", "b1", "2022-01-05", None, "SP", 1, None), ("o2", "b1", None, "toys", None, 1, "5"), (None, None, None, None, None, 4, None)]
    mart = spark.createDataFrame(lines, "order_id string, customer_unique_id string, day string, category_name string, customer_state string, quantity long, price string")
    mart = mart.selectExpr("*", "cast(day AS date) AS purchase_date", "cast(price AS decimal(18,2)) AS total_price")
    rows = R.sales_cube(mart).collect()
    of = lambda *flags: {(r["category_name"], r["customer_state"]): r for r in rows if (r["by_month"], r["by_category"], r["by_state"]) == flags}
    for flags in {tuple(r)[:3] for r in rows}:
        assert sum(r["units"] for r in rows if tuple(r)[:3] == flags) == 8
    total = of(False, False, False)[None, None]
    assert (total["orders"], total["buyers"], total["units"], float(total["revenue"])) == (2, 1, 8, 15)
    unknown = of(False, True, False)[None, None]
    assert (unknown["orders"], unknown["units"], unknown["revenue"]) == (1, 5, None)


def test_complaints_count_each_review_once(spark):
    # Made-up reviews.
    rows = [(1, "Ruim", "ruim, RUIM!"), (2, None, "atraso café"), (2, None, "atraso café"), (5, "bom", "café"), (4, None, "bom"), (3, None, "ruim"), (None, None, "ruim"), (1, " ", "..."), (5, None, None)]
    found = reviews.complaint_words(spark.createDataFrame(rows, "review_score long, review_comment_title string, review_comment_message string"))
    got = {r["word"]: (r["bad_reviews"], r["good_reviews"], r["bad_share"], r["good_share"]) for r in found.collect()}
    assert got == {"ruim": (1, 0, 0.5, 0.0), "atraso": (1, 0, 0.5, 0.0)}
    assert reviews.complaint_words(spark.createDataFrame(rows[-2:], "review_score long, review_comment_title string, review_comment_message string")).count() == 0


def test_changes_lead_from_one_table_to_the_other(spark):
    before, after = [(1, "a"), (1, "a"), (2, None), (3, "c")], [(1, "a"), (2, None), (4, "d"), (4, "d")]
    frame = lambda rows: spark.createDataFrame(rows, "id long, name string")
    got = Counter(map(tuple, changes(frame(before), frame(after)).collect()))
    assert got == {(1, "a", "removed"): 1, (3, "c", "removed"): 1, (4, "d", "added"): 2}


@pytest.fixture
def loaded(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="emporium-changes-"), bronze="chg_bronze", silver="chg_silver", gold="chg_gold")
    W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001")))
    return wh


def test_changes_are_the_same_after_a_stop_and_a_repeat(spark, loaded, monkeypatch):
    orders = loaded.table("bronze", "orders").where("order_id IS NOT NULL").limit(20).withColumn("order_status", W.F.lit("lost")).checkpoint()
    delivery = {t: orders if t == "orders" else loaded.table("bronze", t).limit(0) for t in W.DELIVERY_KEYS}
    before = Counter(map(tuple, loaded.table("gold", "fact_orders").collect()))

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(W, "publish_gold", stopped)
        with pytest.raises(InterruptedError):
            W.record_changes(loaded, delivery, "one")
    results = [Counter(map(tuple, W.record_changes(loaded, delivery, "one").collect())) for _ in range(2)]
    assert results[0] == results[1] and results[0]
    for *fact, change in results[0].elements():
        before[tuple(fact)] += 1 if change == "added" else -1
    assert +before == Counter(map(tuple, loaded.table("gold", "fact_orders").collect())) and min(before.values()) >= 0
