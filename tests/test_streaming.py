"""Streams over files that arrive in several batches, with a stop and restart in between."""

from __future__ import annotations

import os
import tempfile
import time
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming.daily_revenue import stream_daily_revenue
from emporium.streaming.ingest import ingest_orders
from emporium.streaming.sources import run_until_caught_up
from emporium.streaming.upsert import KeyedSnapshots, upsert_files, upsert_orders

ORDER_FIELDS = RAW_SCHEMAS["raw_orders"].fieldNames()
ITEM_FIELDS = RAW_SCHEMAS["raw_order_items"].fieldNames()

# Invented order rows: repeats within and across files, a later version of o1,
# NULL ids and NULL times.
ORDER_FILES = [
    [
        ("o1", "c1", "shipped", "2022-01-01 10:00:00", "2022-01-01 11:00:00", None, None, "2022-01-20 00:00:00"),
        ("o1", "c1", "shipped", "2022-01-01 10:00:00", "2022-01-01 11:00:00", None, None, "2022-01-20 00:00:00"),
        ("o2", "c2", "created", "2022-01-02 10:00:00", None, None, None, None),
        (None, "c3", None, None, None, None, None, None),
    ],
    [
        ("o3", "c3", "delivered", "2022-01-03 10:00:00", None, None, "2022-01-09 10:00:00", "2022-01-15 00:00:00"),
        (None, "c3", None, None, None, None, None, None),
        ("o2", "c2", "created", "2022-01-02 10:00:00", None, None, None, None),
    ],
    [
        ("o1", "c1", "delivered", "2022-01-01 10:00:00", "2022-01-01 11:00:00", "2022-01-02 09:00:00",
         "2022-01-05 12:00:00", "2022-01-20 00:00:00"),
        ("o4", "c4", "Delivered ", "2021-12-31 23:00:00", None, None, None, "2022-01-09 00:00:00"),
        ("o1", "c1", "delivered", "2022-01-01 10:00:00", "2022-01-01 11:00:00", "2022-01-02 09:00:00",
         "2022-01-05 12:00:00", "2022-01-20 00:00:00"),
    ],
]


ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}


def _write(folder: str, name: str, fields, rows, when: float, schema) -> None:
    arrow_schema = pa.schema([(f.name, ARROW_TYPES[f.dataType.typeName()]) for f in schema.fields])
    table = pa.Table.from_pylist([dict(zip(fields, r)) for r in rows], schema=arrow_schema)
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (when, when))


def _land(folder: str, files, fields, schema, prefix: str, first: int, last: int) -> None:
    base = time.time() - 1000
    for i in range(first, last):
        _write(folder, f"{prefix}-{i}.parquet", fields, files[i], base + 10 * i, schema)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_ingest_keeps_each_distinct_row_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="emporium-ingest-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    schema = RAW_SCHEMAS["raw_orders"]
    _land(src, ORDER_FILES, ORDER_FIELDS, schema, "orders", 0, 2)
    run_until_caught_up(ingest_orders(spark, src, out, ck, max_files_per_trigger=1))
    _land(src, ORDER_FILES, ORDER_FIELDS, schema, "orders", 2, 3)
    run_until_caught_up(ingest_orders(spark, src, out, ck, max_files_per_trigger=1))
    run_until_caught_up(ingest_orders(spark, src, out, ck, max_files_per_trigger=1))
    got = [tuple(r) for r in spark.read.schema(schema).parquet(out).collect()]
    expected = {r for f in ORDER_FILES for r in f}
    assert _sorted(got) == _sorted(expected)


def _brute_force_latest():
    latest = {}
    for f in ORDER_FILES:
        for r in f:
            if r[0] is not None:
                latest[r[0]] = r
    return _sorted(latest.values())


def test_upsert_last_version_wins_whatever_the_batches(spark):
    for per_trigger in (1, None):
        work = tempfile.mkdtemp(prefix="emporium-upsert-")
        src = f"{work}/src"
        os.makedirs(src)
        table = KeyedSnapshots(spark, f"{work}/current")
        schema = RAW_SCHEMAS["raw_orders"]
        _land(src, ORDER_FILES, ORDER_FIELDS, schema, "orders", 0, 1)
        run_until_caught_up(upsert_orders(spark, src, table, f"{work}/ck", max_files_per_trigger=per_trigger))
        _land(src, ORDER_FILES, ORDER_FIELDS, schema, "orders", 1, 3)
        run_until_caught_up(upsert_orders(spark, src, table, f"{work}/ck", max_files_per_trigger=per_trigger))
        run_until_caught_up(upsert_orders(spark, src, table, f"{work}/ck", max_files_per_trigger=per_trigger))
        got = [tuple(r) for r in table.current().collect()]
        assert _sorted(got) == _brute_force_latest(), per_trigger


def test_one_batch_upsert_equals_the_stream(spark):
    work = tempfile.mkdtemp(prefix="emporium-upsert-batch-")
    src = f"{work}/src"
    os.makedirs(src)
    _land(src, ORDER_FILES, ORDER_FIELDS, RAW_SCHEMAS["raw_orders"], "orders", 0, 3)
    table = KeyedSnapshots(spark, f"{work}/current")
    got = [tuple(r) for r in upsert_files(spark, src, table, batch=0).collect()]
    assert _sorted(got) == _brute_force_latest()
    again = [tuple(r) for r in upsert_files(spark, src, table, batch=1).collect()]
    assert _sorted(again) == _brute_force_latest()


# Invented item rows: repeats, a late row for an early day, NULL and invalid times.
ITEM_FILES = [
    [
        ("o1", 1, "p1", "s1", "2022-01-05 10:00:00", 10.005, 1.0),
        ("o1", 2, "p1", "s1", "2022-01-05 10:00:00", 10.005, 1.0),
        ("o2", 1, "p2", "s1", "2022-01-06 10:00:00", None, 2.0),
    ],
    [
        ("o3", 1, "p2", "s2", "2022-01-06 23:59:59", 5.0, None),
        ("o4", 1, "p3", "s2", None, 7.0, 1.0),
        ("o5", 1, "p3", "s2", "06/01/2022", 7.0, 1.0),
    ],
    [
        ("o0", 1, "p1", "s1", "2022-01-01 08:00:00", 3.0, 0.5),
        ("o1", 1, "p1", "s1", "2022-01-05 10:00:00", 10.005, 1.0),
    ],
]


def test_daily_revenue_counts_every_row_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="emporium-daily-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    schema = RAW_SCHEMAS["raw_order_items"]
    _land(src, ITEM_FILES, ITEM_FIELDS, schema, "items", 0, 2)
    run_until_caught_up(stream_daily_revenue(spark, src, out, ck, max_files_per_trigger=1))
    _land(src, ITEM_FILES, ITEM_FIELDS, schema, "items", 2, 3)
    run_until_caught_up(stream_daily_revenue(spark, src, out, ck, max_files_per_trigger=1))
    got = {str(r["ship_date"]): (r["units"], r["revenue"], r["freight"]) for r in spark.read.parquet(out).collect()}

    def money(v):
        return None if v is None else Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = {}
    for f in ITEM_FILES:
        for r in f:
            t = r[4]
            if t is None or len(t) != 19:
                continue
            units, rev, fr = expected.get(t[:10], (0, None, None))
            p, q = money(r[5]), money(r[6])
            rev = rev if p is None else (p if rev is None else rev + p)
            fr = fr if q is None else (q if fr is None else fr + q)
            expected[t[:10]] = (units + 1, rev, fr)
    assert got == expected


def test_stream_jobs_resume_instead_of_repeating(spark):
    from emporium.jobs import streams
    from tests.compare import data_dir

    src = data_dir("sf0.001")
    raw = spark.read.parquet(f"{src}/raw_orders.parquet")
    first = streams.orders_stream_ingest(spark, src).count()
    second = streams.orders_stream_ingest(spark, src).count()
    assert first == second == raw.distinct().count()
    upserted = streams.incremental_orders_upsert(spark, src).count()
    assert streams.incremental_orders_upsert(spark, src).count() == upserted
    daily = sorted(map(repr, streams.items_stream_daily_revenue(spark, src).collect()))
    assert sorted(map(repr, streams.items_stream_daily_revenue(spark, src).collect())) == daily


def _feed(folder, orders, items):
    """Both feeds of a source folder, each a folder of parts."""
    for name, rows in (("raw_orders", orders), ("raw_order_items", items)):
        rows.repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_stream_jobs_read_folders_and_notice_replaced_files(spark, tmp_path):
    from emporium.jobs import streams
    from emporium.sources.raw import read_raw
    from tests.compare import data_dir

    jobs = (streams.orders_stream_ingest, streams.items_stream_daily_revenue, streams.incremental_orders_upsert)
    rows = lambda job, folder: sorted(map(repr, job(spark, folder).collect()))
    source, parts = data_dir("sf0.001"), str(tmp_path / "parts")
    orders, items = read_raw(spark, source, "raw_orders"), read_raw(spark, source, "raw_order_items")
    # Each order once, so that the order of the parts does not decide which version is last.
    orders = orders.dropDuplicates(["order_id"]).checkpoint()
    _feed(parts, orders, items)
    single = str(tmp_path / "single")
    os.makedirs(single)
    for name, frame in (("raw_orders", orders), ("raw_order_items", items)):
        pq.write_table(frame.toArrow(), f"{single}/{name}.parquet")
    for job in jobs:
        assert rows(job, parts) == rows(job, single) != []
    _feed(parts, orders.limit(5), items.limit(5))
    assert len(rows(streams.orders_stream_ingest, parts)) == 5
    assert len(rows(streams.incremental_orders_upsert, parts)) == orders.limit(5).where("order_id IS NOT NULL").count()
    assert sum(r["units"] for r in streams.items_stream_daily_revenue(spark, parts).collect()) <= 5


def test_a_stream_resumes_from_another_working_folder(spark, tmp_path, monkeypatch):
    from emporium.streaming.state import Feed, stream_folder

    spark.range(3).write.parquet(str(tmp_path / "in" / "raw_orders.parquet"))
    place = lambda: stream_folder(spark, str(tmp_path / "state"), Feed.find(spark, f"file://{tmp_path}/in", "raw_orders"))
    first = place()
    monkeypatch.chdir(tmp_path)
    assert place() == first
    spark.range(1).write.mode("append").parquet(str(tmp_path / "in" / "raw_orders.parquet"))
    assert place() == first


def test_stuck_orders_follow_late_news(spark):
    from emporium.streaming.state import Feed
    from emporium.streaming.stuck_orders import MARKS, follow_orders, stuck_orders

    order = lambda i, status, bought, approved=None, carrier=None: (i, "c", status, bought, approved, carrier, None, None)
    # Invented news: o1 and o2 are invoiced on the 2nd, o3 on the 20th; later o1 turns out to have left in time.
    files = [
        [order("o1", "Invoiced ", "2022-01-01 10:00:00", "2022-01-02 10:00:00"), order("o2", "invoiced", "2022-01-01 10:00:00", "2022-01-02 10:00:00")],
        [order("o3", "invoiced", "2022-01-09 10:00:00", "2022-01-20 10:00:00"), order(None, "created", "2022-01-15 00:00:00")],
        [order("o1", "shipped", "2022-01-01 10:00:00", "2022-01-02 10:00:00", "2022-01-05 10:00:00"), order("o2", "shipped", "2022-01-01 10:00:00", None, "2022-01-09 10:00:01")],
        [order("o2", "canceled", None)],
    ]
    expected = [set(), {("o1", None), ("o2", None)}, {("o2", 9)}, set()]
    folder, out = tempfile.mkdtemp(prefix="emporium-stuck-"), tempfile.mkdtemp(prefix="emporium-stuck-out-")
    for n, want in enumerate(expected):
        _land(folder, files, ORDER_FIELDS, RAW_SCHEMAS["raw_orders"], "orders", n, n + 1)
        feeds = [Feed(folder, "orders-[02]*", frozenset()), Feed(folder, "orders-[13]*", frozenset())]
        for _ in range(2):  # a restart without new files changes nothing
            run_until_caught_up(follow_orders(spark, feeds, f"{out}/orders", f"{out}/checkpoint"))
        got = stuck_orders(spark.read.schema(MARKS).parquet(f"{out}/orders"), days=7).collect()
        assert {(r["order_id"], r["handed_over_at"] and r["handed_over_at"].day) for r in got} == want
