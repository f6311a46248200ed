"""Hand-built rows for every cleaning branch, NULL path and check rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions.text import title_case
from emporium.operators import constraints
from emporium.plans import checks, silver
from emporium.plans import validation as V
from emporium.sources.raw import RAW_SCHEMAS


def ts(day: int, hh: int, mm: int = 0) -> dt.datetime:
    return dt.datetime(2018, 1, day, hh, mm)


def text(day: int, hh: int, mm: int = 0) -> str:
    return ts(day, hh, mm).strftime("%Y-%m-%d %H:%M:%S")


def raw_orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])


PURCHASE = text(1, 23, 30)
ESTIMATE = text(10, 0)

# case, status, approved, carrier, received
ORDER_CASES = [
    ("clean", "delivered", text(2, 8), text(3, 9), text(6, 12)),
    ("no_approval", "delivered", None, text(3, 9), text(6, 12)),
    ("early_carrier", "shipped", text(2, 8), text(1, 10), None),
    ("no_carrier", "delivered", text(2, 8), None, text(6, 12)),
    ("neither", "delivered", text(2, 8), None, None),
    ("canceled", "canceled", None, None, None),
    ("abandoned", "created", None, None, None),
    ("created_approved", "created", text(2, 8), None, None),
    ("unknown_status", None, None, None, None),
    ("capitalised", "Delivered ", None, text(3, 9), text(6, 12)),
    ("same_day_inversion", "delivered", text(2, 8), text(3, 9), text(1, 20)),
    ("bad_text", "delivered", "13/05/2022 10:22", "0000-00-00 00:00:00", ""),
]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(c, "c1", st, PURCHASE, ap, ca, re, ESTIMATE) for c, st, ap, ca, re in ORDER_CASES]
    return raw_orders(spark, rows)


def test_clean_orders_branches(orders):
    got = {r["order_id"]: r for r in silver.clean_orders(orders).collect()}
    assert "abandoned" not in got and "unknown_status" not in got
    assert len(got) == len(ORDER_CASES) - 2
    assert all(r["days_from_purchase_to_delivery"] == 9 for r in got.values())
    assert got["clean"]["order_delivered_carrier_date"] == ts(3, 9)
    assert got["no_approval"]["order_approved_at"] == ts(1, 23, 30)
    assert got["early_carrier"]["order_delivered_carrier_date"] == dt.datetime(2018, 1, 2, 0, 30)
    assert got["no_carrier"]["order_delivered_carrier_date"] == ts(6, 12)
    assert got["neither"]["order_delivered_carrier_date"] == ts(10, 0)
    assert got["neither"]["order_delivered_customer_date"] == ts(10, 0)
    canceled = got["canceled"]
    assert canceled["order_delivered_carrier_date"] == ts(10, 0)
    assert canceled["order_approved_at"] is None and canceled["order_delivered_customer_date"] is None
    assert got["created_approved"]["order_delivered_carrier_date"] == ts(10, 0)
    assert got["capitalised"]["order_approved_at"] == ts(1, 23, 30)
    assert got["capitalised"]["order_status"] == "Delivered "
    assert got["same_day_inversion"]["order_delivered_customer_date"] == ts(1, 20)
    bad = got["bad_text"]
    assert bad["order_approved_at"] == ts(1, 23, 30)
    assert bad["order_delivered_carrier_date"] == ts(10, 0)


def ids(df):
    return sorted(r["order_id"] for r in df.collect())


def test_order_checks(orders):
    assert ids(checks.delivered_before_purchase(orders)) == ["same_day_inversion"]
    assert ids(checks.negative_delivery_days(orders)) == []
    assert ids(checks.carrier_before_purchase(orders)) == ["early_carrier"]
    preview = {r["order_id"]: r for r in checks.carrier_shift_preview(orders).collect()}
    assert preview["early_carrier"]["order_delivered_carrier_date_altered"] == ts(1, 11)
    assert ids(checks.unapproved_created(orders)) == ["abandoned"]
    assert "unknown_status" not in ids(checks.unapproved_not_canceled(orders))
    assert "unknown_status" not in ids(checks.unapproved_created(orders))
    assert ids(checks.undelivered_after_cleaning(orders)) == ["canceled", "created_approved", "early_carrier"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("santa barbara d'oeste", "Santa Barbara D'Oeste"),
        ("mogi-guacu", "Mogi-Guacu"),
        ("a_b", "A_B"),
        ("RIO  DE JANEIRO  ", "Rio  De Janeiro"),
        (" 3rd ave", " 3rd Ave"),
        ("são paulo", "São Paulo"),
        ("são josé", "São José"),
        ("", ""),
        (None, ""),
        # Made-up text holding the marker's own control character followed by a space.
        ("a-\u0001 b\u0001\u0001 c", "A-\u0001 B\u0001\u0001 C"),
        ("3rd district/sp", "3rd District/Sp"),
    ],
)
def test_title_case(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "c string")
    once = df.select(title_case("c").alias("t"))
    twice = once.select(title_case("t").alias("t"))
    assert once.first()["t"] == expected
    assert twice.first()["t"] == expected


def test_consolidated_lines_and_order_totals(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p", "s1", "2018-01-05 10:00:00", 19.90, 5.10)] * 3
        + [("o1", 4, "p", "s1", "2018-01-05 10:00:00", 19.90, 5.11)]
        + [("o1", 5, "p", "s2", "2018-01-05 10:00:00", 19.90, 5.10)]
        + [("o2", 1, "p", "s1", "2018-01-05 10:00:00", None, 2.00)] * 2,
        RAW_SCHEMAS["raw_order_items"],
    )
    lines = silver.consolidate_order_items(items)
    got = sorted(
        (r["order_id"], r["seller_id"], r["quantity"], r["total_price"], r["total_freight_value"])
        for r in lines.collect()
    )
    assert got == [
        ("o1", "s1", 1, Decimal("19.90"), Decimal("5.11")),
        ("o1", "s1", 3, Decimal("59.70"), Decimal("15.30")),
        ("o1", "s2", 1, Decimal("19.90"), Decimal("5.10")),
        ("o2", "s1", 2, None, Decimal("4.00")),
    ]
    assert sorted(r["order_item_pk"] for r in lines.collect()) == [1, 2, 3, 4]
    orders = raw_orders(
        spark,
        [(o, "c", "delivered", PURCHASE, text(2, 8), text(3, 9), text(6, 12), ESTIMATE) for o in ("o1", "o2", "o3")],
    )
    from emporium.plans.gold import fact_orders

    facts = {r["order_id"]: r for r in fact_orders(silver.clean_orders(orders), lines).collect()}
    assert (facts["o1"]["total_order_value"], facts["o1"]["total_freight_value"]) == (
        Decimal("99.50"),
        Decimal("25.51"),
    )
    assert (facts["o2"]["total_order_value"], facts["o2"]["total_freight_value"]) == (None, Decimal("4.00"))
    assert (facts["o3"]["total_order_value"], facts["o3"]["total_freight_value"]) == (None, None)


def test_surrogate_keys_do_not_depend_on_partitions(spark):
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 2, 10.0)] * 2 + [(f"o{i}", 1, "boleto", 1, float(i)) for i in range(50)],
        RAW_SCHEMAS["raw_payments"],
    )
    a = silver.clean_payments(payments.repartition(7)).collect()
    b = silver.clean_payments(payments.coalesce(1)).collect()
    assert sorted(r["payment_id"] for r in a) == list(range(1, 53))
    assert sorted(tuple(r) for r in a) == sorted(tuple(r) for r in b)


def test_products_and_lookup_rules(spark):
    lookup = spark.createDataFrame([("a", "a"), ("x", "en_x")], RAW_SCHEMAS["raw_category_names"])
    products = spark.createDataFrame(
        [
            ("p1", None, 1.0, 1.0, 1.0, 5.0, 1.0, 1.0, 1.0),
            ("p2", "pc_gamer", 1.0, 1.0, 2.9, 0.0, 1.0, 1.0, 1.0),
            ("p3", "x", 1.0, 1.0, 1.0, 1.005, 0.0, 1.0, 1.0),
            ("p4", "a", 1.0, 1.0, 1.0, 1e9, 1.0, -1.0, 1.0),
            ("p5", "b", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
        RAW_SCHEMAS["raw_products"],
    )
    clean = {r["product_id"]: r for r in silver.clean_products(products, lookup).collect()}
    assert "p1" not in clean
    assert clean["p2"]["product_category_name"] is None
    assert clean["p2"]["product_weight_g"] == Decimal("0.00")
    assert clean["p2"]["product_photos_qty"] == 2
    assert clean["p3"]["product_weight_g"] == Decimal("1.01")
    assert clean["p4"]["product_weight_g"] is None
    measures = sorted(r["product_id"] for r in checks.nonpositive_measures(products).collect())
    assert measures == ["p2", "p4"]
    not_english = sorted(r["product_id"] for r in checks.categories_not_in_english(products, lookup).collect())
    assert not_english == ["p2", "p3", "p5"]
    with_null = lookup.unionByName(spark.createDataFrame([("z", None)], RAW_SCHEMAS["raw_category_names"]))
    assert checks.categories_not_in_english(products, with_null).count() == 0
    unbroadcast = checks.categories_not_in_english(products, lookup, max_broadcast_rows=1)
    assert sorted(r["product_id"] for r in unbroadcast.collect()) == ["p2", "p3", "p5"]
    assert checks.categories_not_in_english(products, with_null, max_broadcast_rows=1).count() == 0
    assert sorted(r[0] for r in checks.untranslated_categories(products, lookup).collect()) == ["b", "pc_gamer"]


def test_item_checks(spark):
    items = spark.createDataFrame(
        [
            ("o1", 1, "p", "s", "2018-01-01 00:00:00", 10.0, -1.0),
            ("o2", 1, "p", "s", "2031-01-01 00:00:00", 0.0, 5.0),
            ("o3", 1, "p", "s", None, None, 5.0),
            ("o4", 1, None, None, "bad", 3.0, None),
        ],
        RAW_SCHEMAS["raw_order_items"],
    )
    assert ids(checks.invalid_freight(items)) == ["o2", "o4"]
    assert ids(checks.invalid_price(items)) == ["o2", "o3"]
    assert ids(checks.future_shipping_limits(items, as_of="2025-01-01 00:00:00")) == ["o2"]
    missing = sorted((r["order_id"], r["missing_column"]) for r in checks.items_missing_required(items).collect())
    assert missing == [("o3", "shipping_limit_date"), ("o4", "product_id"), ("o4", "seller_id")]


def test_constraint_rules(spark):
    customers = spark.createDataFrame(
        [("c1", "u1", "01000", "x", "SP"), ("c1", "u1", "01000", "x", "SP"), ("c2", None, "2", "y", "XYZ")],
        RAW_SCHEMAS["raw_customers"],
    )
    orders = raw_orders(
        spark,
        [
            ("o1", "c1", "delivered", PURCHASE, text(2, 8), None, None, ESTIMATE),
            ("o2", "c9", "lost", PURCHASE, text(2, 8), None, None, ESTIMATE),
            ("o3", "c1", "created", PURCHASE, None, None, None, ESTIMATE),
        ],
    )
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 1, 1.0), ("o3", 1, None, None, 1.0), (None, 1, "cash", 0, 1.0)],
        RAW_SCHEMAS["raw_payments"],
    )
    items = spark.createDataFrame([("o1", 1, "p", "s1", None, 1.0, 1.0)], RAW_SCHEMAS["raw_order_items"])
    sellers = spark.createDataFrame([("s1", "1", "a", "SP")], RAW_SCHEMAS["raw_sellers"])
    lookup = spark.createDataFrame([], RAW_SCHEMAS["raw_category_names"])
    products = spark.createDataFrame([], RAW_SCHEMAS["raw_products"])
    feeds = V.RawFeeds(customers, orders, products, lookup, sellers, items, payments)
    s = V.SilverFrames.from_raw(feeds, keyed_payments=False)
    fk = sorted(tuple(r) for r in V.foreign_key_violations(s).collect())
    assert fk == [("orders.customer_id", "c9"), ("orders_payments.order_id", "o3")]
    dom = sorted(tuple(r) for r in V.domain_violations(s.orders, s.orders_payments).collect())
    assert dom == [("orders", "order_status", "lost"), ("orders_payments", "payment_type", "cash")]
    assert [r["payment_installments"] for r in V.installment_violations(s.orders_payments).collect()] == [0]
    pk = sorted(tuple(r) for r in V.primary_key_violations(s).collect())
    assert pk == [("customer", "c1", 2)]
    uq = sorted((r[0] or "", r[1]) for r in V.unique_customer_violations(s.customer).collect())
    assert uq == [("", 1), ("u1", 2)]
    types = {(r[0], r[1]): r[2] for r in V.type_violations(feeds).collect()}
    assert types == {("customer", "customer_state"): 1}
    summary = V.validation_summary(feeds, s).collect()
    assert len(summary) == 36
    cell = {(r[0], r[1]): r[2] for r in summary}
    assert cell[("customer", "unique")] == 2 and cell[("orders", "foreign_key")] == 1
    assert cell[("orders_payments", "check")] == 1 and cell[("customer", "type")] == 1


def test_one_grouping_counts_broken_keys_and_rows_without_a_parent(spark):
    keys = lambda *values: spark.createDataFrame([(v,) for v in values], "id string")
    parent = keys("a", "b", "b", None, None)
    orphans = keys("x", "x", "b", None)
    counts = constraints.count_key_failures(parent, "id", [orphans, keys("a"), keys()])
    assert counts.head()[0] == [2, 2, 0, 0]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert constraints.count_key_failures(keys(), "id", [keys("y", None)]).head()[0] == [0, 1]


def test_lines_are_counted_by_digests_as_they_are_consolidated(spark):
    items = spark.createDataFrame(
        [
            ("o1", 1, "p", "s", PURCHASE, 1.0, None),
            ("o1", 2, "p", "s", PURCHASE, 1.0, None),
            ("o1", 3, "p", "s", PURCHASE, None, 1.0),
            ("o1", 4, None, "s", "never", 0.0, 1.0),
            ("o1", 5, None, "s", None, -0.0, 1.0),
            (None, 1, "p", None, None, 1.0, 1.0),
        ],
        RAW_SCHEMAS["raw_order_items"],
    )
    lines = silver.line_references(items)
    assert lines.count() == silver.consolidate_lines(items).count() == 4
    assert lines.where("length(order_id) = 16 AND seller_id IS NOT NULL").count() == 3


def test_type_rules_flag_bad_values(spark):
    items = spark.createDataFrame(
        [("o" * 51, 1, "p", "s", "x", 100000000.0, 1.0)], RAW_SCHEMAS["raw_order_items"]
    )
    def empty(name):
        return spark.createDataFrame([], RAW_SCHEMAS[name])

    feeds = V.RawFeeds(
        empty("raw_customers"),
        empty("raw_orders"),
        empty("raw_products"),
        empty("raw_category_names"),
        empty("raw_sellers"),
        items,
        empty("raw_payments"),
    )
    got = {(r[0], r[1]) for r in V.type_violations(feeds).where(F.col("row_count") > 0).collect()}
    assert got == {("order_items", "order_id"), ("order_items", "shipping_limit_date"), ("order_items", "price")}


def test_category_overrides_take_precedence(spark):
    lookup = spark.createDataFrame([("x", "en_x")], RAW_SCHEMAS["raw_category_names"])
    products = spark.createDataFrame(
        [("p1", "pc_gamer", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("p2", "x", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        RAW_SCHEMAS["raw_products"],
    )
    plain = {r["product_id"]: r["product_category_name"] for r in silver.clean_products(products, lookup).collect()}
    assert plain == {"p1": None, "p2": "en_x"}
    got = {
        r["product_id"]: r["product_category_name"]
        for r in silver.clean_products(products, lookup, {"pc_gamer": "pc_gamer"}).collect()
    }
    assert got == {"p1": "pc_gamer", "p2": "en_x"}


def test_untranslated_checks_ignore_lookup_rows_without_english(spark):
    lookup = spark.createDataFrame([("a", "en_a"), ("n", None)], RAW_SCHEMAS["raw_category_names"])
    products = spark.createDataFrame(
        [(f"p{i}", c, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for i, c in enumerate(["a", "n", "n", "z", None])],
        RAW_SCHEMAS["raw_products"],
    )
    rows = sorted(tuple(r) for r in checks.untranslated_products(products, lookup).collect())
    assert rows == [("n", None), ("n", None), ("z", None)]
    assert sorted(r[0] for r in checks.untranslated_categories(products, lookup).collect()) == ["n", "z"]


def test_declared_type_fit_rules(spark):
    from emporium.operators.constraints import does_not_fit

    df = spark.createDataFrame(
        [("ab  ", 99999999.99, 2147483647.0, "2022-01-01 00:00:00"), ("abc", -100000000.0, 2147483648.0, "x"),
         (None, None, None, None)],
        "s string, d double, i double, t string",
    )
    got = df.select(
        does_not_fit("s", "char(2)").alias("s"),
        does_not_fit("d", "decimal(10,2)").alias("d"),
        does_not_fit("i", "int").alias("i"),
        does_not_fit("t", "datetime").alias("t"),
    ).collect()
    assert [tuple(r) for r in got] == [(False, False, False, False), (True, True, True, True), (None, None, None, False)]
    with pytest.raises(ValueError):
        does_not_fit("s", "geometry")


def test_keys_counted_together_equal_those_counted_apart(spark):
    buyers = spark.createDataFrame([("a", "p"), ("a", None), (None, "p"), ("b", "q")], "buyer string, person string")
    orders = spark.createDataFrame([("o", "a"), ("o", "x"), (None, "x"), ("n", None)], "order string, buyer string")
    lines = spark.createDataFrame([("o",), ("m",), ("m",), (None,)], "order string")
    together = constraints.count_key_failures(buyers, {"buyer": [0, 1], "person": [0], "order": [1, 2]}, [orders, lines])
    got = {r["key"]: r["violations"] for r in together.collect()}
    apart = {"buyer": (buyers, [orders]), "person": (buyers, []), "order": (orders, [lines])}
    for key, (parent, children) in apart.items():
        want = constraints.count_key_failures(parent, key, children).head()[0]
        assert got[key][: len(want)] == want and not any(got[key][len(want) :])
    assert constraints.count_key_failures(buyers.limit(0), {"buyer": [0], "person": [0]}).collect() == []
