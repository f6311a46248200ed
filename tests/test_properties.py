"""Properties of the column expressions against plain-Python brute force on generated text."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from emporium.functions.text import title_case
from emporium.functions.times import parse_time

WORDISH = "aAzZ09 -'_/.çãéÉÇÃ" + "é" + "ñÑ"


def is_word_char(ch: str) -> bool:
    return unicodedata.category(ch)[0] in ("L", "M", "N")


def brute_title_case(text: str | None) -> str:
    if text is None:
        return ""
    text = text.rstrip(" ")
    out, prev_word = [], False
    for ch in text:
        if is_word_char(ch) and not prev_word:
            out.append(ch.upper())
        else:
            out.append(ch.lower())
        prev_word = is_word_char(ch)
    return "".join(out)


def brute_parse(text: str | None):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(alphabet=WORDISH, max_size=24)), min_size=1, max_size=60))
def test_title_case_matches_brute_force_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    rows = df.select("c", title_case("c").alias("t")).select("c", "t", title_case("t").alias("tt")).collect()
    for r in rows:
        assert r["t"] == brute_title_case(r["c"]), r
        assert r["tt"] == r["t"], r


def _time_texts():
    digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
    shaped = st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.integers(0, 25),
        st.integers(0, 61),
        st.integers(0, 61),
    )
    return st.one_of(st.none(), shaped, st.builds(lambda a, b: f"{a}/{b}", digits, digits), st.text(max_size=20))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_time_texts(), min_size=1, max_size=80))
def test_parse_time_accepts_exactly_valid_calendar_times(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    for r in df.select("t", parse_time("t").alias("p")).collect():
        assert r["p"] == brute_parse(r["t"]), r


STATUSES = ["delivered", "Delivered ", "created", "CREATED", "canceled", "shipped", "lost", None, ""]
TIMES = [
    None,
    "",
    "2022-01-01 10:00:00",
    "2022-01-01 09:00:00",
    "2022-01-02 08:30:00",
    "2021-12-31 23:59:59",
    "2022-01-05 00:00:00",
    "2022-02-30 10:00:00",
    "13/05/2022 10:22",
]


def _status_is(status, name):
    return status is not None and status.rstrip(" ").lower() == name


def brute_clean_order(row):
    oid, cid, status, pu, ap, ca, re_, es = row[:3] + tuple(brute_parse(t) for t in row[3:])
    if ap is None and (status is None or _status_is(status, "created")):
        return None
    delivered = _status_is(status, "delivered")
    approved = pu if ap is None and delivered else ap
    if ca is not None and pu is not None and ca < pu:
        carrier = pu + dt.timedelta(hours=1)
    else:
        carrier = ca if ca is not None else (re_ if re_ is not None else es)
    received = es if re_ is None and delivered else re_
    days = None if es is None or pu is None else (es.date() - pu.date()).days
    return (oid, cid, status, pu, approved, carrier, received, es, days)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["o1", "o2", None]),
            st.sampled_from(["c1", None]),
            st.sampled_from(STATUSES),
            *[st.sampled_from(TIMES) for _ in range(5)],
        ),
        min_size=1,
        max_size=40,
    )
)
def test_clean_orders_matches_the_rules(spark, rows):
    from emporium.plans.silver import clean_orders
    from emporium.sources.raw import RAW_SCHEMAS

    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])
    got = sorted(map(repr, (tuple(r) for r in clean_orders(df).collect())))
    expected = sorted(map(repr, (r for r in map(brute_clean_order, rows) if r is not None)))
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["o1", "o2", None]),
            st.integers(1, 3),
            st.sampled_from(["p1", None]),
            st.sampled_from(["s1", "s2"]),
            st.sampled_from(["2022-01-01 10:00:00", None, "bad"]),
            st.sampled_from([19.9, 0.0, None, 18.299999999999997]),
            st.sampled_from([5.1, 5.11, None, -1.0]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_consolidated_lines_sum_to_the_unit_rows(spark, rows):
    from decimal import ROUND_HALF_UP, Decimal

    from emporium.plans.silver import consolidate_lines
    from emporium.sources.raw import RAW_SCHEMAS

    def money(v):
        return None if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    groups = {}
    for o, _, p, s, t, price, freight in rows:
        key = (o, p, s, brute_parse(t), price, freight)
        groups[key] = groups.get(key, 0) + 1
    expected = sorted(
        repr((o, p, s, t, money(price), money(freight), q,
              None if price is None else money(price) * q,
              None if freight is None else money(freight) * q))
        for (o, p, s, t, price, freight), q in groups.items()
    )
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_items"])
    got = sorted(
        repr((r["order_id"], r["product_id"], r["seller_id"], r["shipping_limit_date"], r["price"],
              r["freight_value"], r["quantity"], r["total_price"], r["total_freight_value"]))
        for r in consolidate_lines(df).collect()
    )
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["o1", "o2", "o3", None]),
            st.sampled_from(["c1", "c2"]),
            st.sampled_from(STATUSES),
            *[st.sampled_from(TIMES) for _ in range(5)],
        ),
        min_size=1,
        max_size=12,
    ),
    st.lists(
        st.tuples(
            st.sampled_from(["o1", "o2", "o4", None]),
            st.integers(1, 3),
            st.sampled_from(["p1", "p2"]),
            st.sampled_from(["s1"]),
            st.sampled_from(["2022-01-01 10:00:00"]),
            st.sampled_from([10.0, None, 2.5]),
            st.sampled_from([1.0, None]),
        ),
        max_size=20,
    ),
)
def test_fact_orders_join_then_group(spark, orders, items):
    from decimal import ROUND_HALF_UP, Decimal

    from emporium.plans.gold import fact_orders
    from emporium.plans.silver import clean_orders, consolidate_lines
    from emporium.sources.raw import RAW_SCHEMAS

    def money(v):
        return None if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    cleaned = [r for r in map(brute_clean_order, orders) if r is not None]
    groups = {}
    for o in cleaned:
        key = (o[0], o[1], o[3], o[2], o[8])
        acc = groups.setdefault(key, [None, None])
        for it in items:
            if o[0] is not None and it[0] == o[0]:
                p, f = money(it[5]), money(it[6])
                acc[0] = acc[0] if p is None else (p if acc[0] is None else acc[0] + p)
                acc[1] = acc[1] if f is None else (f if acc[1] is None else acc[1] + f)
    expected = sorted(repr((k[0], k[1], k[2], k[3], v[0], v[1], k[4])) for k, v in groups.items())
    o_df = spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"])
    i_df = spark.createDataFrame(items, RAW_SCHEMAS["raw_order_items"])
    got = sorted(repr(tuple(r)) for r in fact_orders(clean_orders(o_df), consolidate_lines(i_df)).collect())
    assert got == expected
