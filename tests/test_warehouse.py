"""Bronze, silver and gold refreshes: isolation of failures, fail mode, reruns, live views."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from emporium.plans import warehouse as W
from emporium.plans.gold import GOLD_VIEWS
from emporium.sources.catalog import Warehouse, append_rows, create_layers, replace_table, write_version
from tests.compare import data_dir


def _wh(spark, tag: str) -> Warehouse:
    root = tempfile.mkdtemp(prefix=f"emporium-{tag}-")
    return Warehouse(spark, root, bronze=f"{tag}_bronze", silver=f"{tag}_silver", gold=f"{tag}_gold")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bronze_isolates_a_failed_source(spark):
    wh = _wh(spark, "iso")
    create_layers(wh)
    sources = W.parquet_sources(spark, data_dir("sf0.001"))

    def broken():
        raise OSError("source file is unreadable")

    sources["sellers"] = broken
    audit = {r["table_name"]: r for r in W.load_bronze(wh, sources).collect()}
    assert len(audit) == 9
    assert audit["sellers"]["loaded"] is False and "unreadable" in audit["sellers"]["error"]
    assert audit["sellers"]["rows_loaded"] is None
    for name, rec in audit.items():
        if name != "sellers":
            assert rec["loaded"] and rec["error"] is None
            assert rec["rows_loaded"] == spark.table(wh.name("bronze", name)).count()
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/raw_orders.parquet")
    assert _rows(spark.table(wh.name("bronze", "orders"))) == _rows(orders)


def test_fail_mode_leaves_silver_untouched_and_report_mode_writes(spark):
    wh = _wh(spark, "fail")
    create_layers(wh)
    W.load_bronze(wh, W.parquet_sources(spark, data_dir("odd")))
    with pytest.raises(W.ValidationFailed):
        W.load_silver(wh, on_violation="fail")
    assert not spark.catalog.tableExists(wh.name("silver", "orders"))
    first = W.load_silver(wh, on_violation="report").collect()
    assert {r["table_name"] for r in first} == set(W.SILVER_ORDER)
    assert sum(r["violations"] for r in first) > 0
    snapshot = {t: _rows(spark.table(wh.name("silver", t))) for t in W.SILVER_ORDER}
    for r in first:
        assert r["rows_written"] == len(snapshot[r["table_name"]])
    W.load_silver(wh, on_violation="report")
    again = {t: _rows(spark.table(wh.name("silver", t))) for t in W.SILVER_ORDER}
    assert again == snapshot
    items = spark.read.parquet(f"{data_dir('odd')}/raw_order_items.parquet").count()
    total = spark.table(wh.name("silver", "order_items")).agg({"quantity": "sum"}).first()[0]
    assert total == items


def test_gold_views_follow_silver_and_refresh_is_repeatable(spark):
    wh = _wh(spark, "gold")
    facts = _rows(W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001"))))
    counts = {r["view_name"]: r["row_count"] for r in W.publish_gold(wh).collect()}
    assert counts["fact_orders"] == len(facts)
    assert _rows(W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001")))) == facts
    W.load_bronze(wh, W.parquet_sources(spark, data_dir("odd")))
    W.load_silver(wh, on_violation="report")
    assert _rows(spark.table(wh.name("gold", "fact_orders"))) != facts
    log = spark.table(wh.name("bronze", "load_log"))
    assert log.where("layer = 'bronze'").count() == 27


def test_reset_recreates_empty_silver_tables_and_audit_records_layers(spark):
    wh = _wh(spark, "reset")
    W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001")))
    before = {t: spark.table(wh.name("silver", t)).schema for t in W.SILVER_ORDER}
    listing = {r["namespace"] for r in W.create_warehouse_layers(wh, reset=True).collect()}
    assert listing == {wh.bronze, wh.silver, wh.gold}
    for t in W.SILVER_ORDER:
        table = spark.table(wh.name("silver", t))
        assert table.count() == 0
        assert [f.name for f in table.schema] == [f.name for f in before[t]]
    assert spark.table(wh.name("gold", "fact_orders")).count() == 0
    audit = W.load_audit(wh)
    layers = {(r["layer"], r["table_name"]) for r in audit.collect()}
    assert ("silver", "*") in layers and ("bronze", "orders") in layers
    assert {("silver", t) for t in W.SILVER_ORDER} <= layers


def test_csv_exports_reach_gold_twice_with_the_same_result(spark):
    from emporium.sources.raw import RAW_SCHEMAS, read_raw

    exports = tempfile.mkdtemp(prefix="emporium-exports-")
    for name in RAW_SCHEMAS:
        df = read_raw(spark, data_dir("sf0.001"), name)
        (
            df.toDF(*[f" {c} " for c in df.columns])
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{exports}/{name}.csv")
        )
    wh = _wh(spark, "csv")
    first = _rows(W.refresh_warehouse(wh, W.csv_sources(spark, exports)))
    audit = {r["table_name"]: r["rows_loaded"] for r in W.load_audit(wh).where("layer = 'bronze'").collect()}
    for name, bronze in W.BRONZE_NAMES.items():
        assert audit[bronze] == read_raw(spark, data_dir("sf0.001"), name).count()
    second = _rows(W.refresh_warehouse(wh, W.csv_sources(spark, exports)))
    assert first == second and len(first) > 0


def test_load_log_survives_a_catalog_that_lost_the_table(spark):
    wh = _wh(spark, "logkeep")
    create_layers(wh)
    sources = W.parquet_sources(spark, data_dir("sf0.001"))
    W.load_bronze(wh, {"sellers": sources["sellers"]})
    spark.sql(f"DROP TABLE {wh.name('bronze', 'load_log')}")
    W.load_bronze(wh, {"sellers": sources["sellers"]})
    assert W.load_audit(wh).count() == 2


def test_a_result_can_be_read_after_a_later_refresh(spark):
    wh = _wh(spark, "reader")
    facts = W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001")))
    expected = _rows(facts)
    W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("odd")))
    assert _rows(facts) == expected
    assert _rows(wh.table("gold", "fact_orders")) != expected


def test_two_refreshes_at_once(spark):
    wh = _wh(spark, "twice")
    create_layers(wh)
    with ThreadPoolExecutor(2) as pool:
        runs = [pool.submit(W.refresh_warehouse, wh, W.parquet_sources(spark, data_dir("sf0.001"))) for _ in range(2)]
        first, second = (_rows(r.result()) for r in runs)
    assert first == second and first


def test_another_process_can_refresh_the_same_folder(spark, tmp_path):
    script = """
import sys
from emporium.plans import warehouse as W
from emporium.session import local_session
from emporium.sources.catalog import Warehouse
spark = local_session(2, spark__sql__warehouse__dir=sys.argv[3])
for _ in range(2):
    print(W.refresh_warehouse(Warehouse(spark, sys.argv[1]), W.parquet_sources(spark, sys.argv[2])).count())
"""
    wh = _wh(spark, "shared")
    other = subprocess.Popen(
        [sys.executable, "-c", script, wh.root, data_dir("sf0.001"), str(tmp_path)], stdout=subprocess.PIPE, text=True
    )
    counts = []
    while other.poll() is None or not counts:
        counts.append(W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001"))).count())
    assert other.returncode == 0
    assert set(other.stdout.read().split()) == {str(n) for n in counts}


def test_bronze_keeps_padded_names_and_extra_columns_and_reports_missing_ones(spark, tmp_path):
    wh = _wh(spark, "columns")
    create_layers(wh)
    sellers = spark.createDataFrame([("s1", 1001, "city", "SP", 7)], "` seller_id ` string, seller_zip_code_prefix int, `seller_city ` string, seller_state string, extra int")
    sellers.write.parquet(str(tmp_path / "raw_sellers.parquet"))
    spark.createDataFrame([("c1",)], "customer_id string").write.parquet(str(tmp_path / "raw_customers.parquet"))
    sources = W.parquet_sources(spark, str(tmp_path))
    audit = {r["table_name"]: r for r in W.load_bronze(wh, {t: sources[t] for t in ("sellers", "customers")}).collect()}
    assert audit["sellers"]["loaded"] and audit["sellers"]["columns_loaded"] == 5
    assert wh.table("bronze", "sellers").head().asDict() == {
        "seller_id": "s1", "seller_zip_code_prefix": "1001", "seller_city": "city", "seller_state": "SP", "extra": 7
    }
    assert not audit["customers"]["loaded"] and "customer_city" in audit["customers"]["error"]


def test_a_delivery_applied_twice_changes_nothing(spark):
    from emporium.jobs.warehouse import _next_delivery

    wh = _wh(spark, "delivery")
    W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("odd")))
    delivery = _next_delivery(spark, data_dir("odd"))
    facts = _rows(W.apply_delivery(wh, delivery))
    assert _rows(W.apply_delivery(wh, delivery)) == facts


def test_refresh_counts_gold_rows_only_when_asked(spark):
    wh = _wh(spark, "counts")
    W.refresh_warehouse(wh, W.parquet_sources(spark, data_dir("sf0.001")))
    spark.sparkContext.setJobGroup("publish", "views alone")
    counts = W.publish_gold(wh)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("publish")
    assert {r["view_name"]: r["row_count"] for r in counts.collect()} == {v: wh.table("gold", v).count() for v in GOLD_VIEWS}


def test_stored_ids_take_little_more_than_their_bits(spark, tmp_path):
    written = write_version(spark.range(20000).selectExpr("md5(cast(id AS string)) AS order_id").coalesce(1), str(tmp_path))
    stored = sum(f.stat().st_size for f in Path(written.folder).glob("*.parquet"))
    assert stored < 20000 * 24


def test_appended_rows_leave_the_stored_files_alone(spark):
    wh = _wh(spark, "append")
    create_layers(wh)
    name = wh.name("bronze", "ids")
    replace_table(spark.range(3).selectExpr("id", "'a' AS feed"), name, wh.location("bronze", "ids"))
    before = set(spark.table(name).inputFiles())
    append_rows(spark.range(3, 5).selectExpr("'b' AS feed", "id"), name)
    assert before < set(spark.table(name).inputFiles())
    assert _rows(spark.table(name)) == [(0, "a"), (1, "a"), (2, "a"), (3, "b"), (4, "b")]
