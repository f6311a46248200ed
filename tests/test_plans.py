"""Physical plans: no Python UDF, no single-partition window over table data, pushed-down filters."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from emporium.jobs import checks, silver
from emporium.plans import reports as R
from emporium.plans import silver as cleaning
from emporium.plans.validation import RawFeeds, SilverFrames, key_rule_counts
from emporium.sources.raw import RAW_SCHEMAS, RawTables
from tests.compare import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("invalid_price", "PushedFilters: [Or(IsNull(price),LessThanOrEqual(price,0.0))]"),
        ("products_without_category", "PushedFilters: [IsNull(product_category_name)]"),
        ("nonpositive_measures", "LessThanOrEqual(product_photos_qty,0.0)"),
    ],
)
def test_check_filters_reach_the_scan(spark, name, pushed):
    assert pushed in _plan(getattr(checks, name)(spark, data_dir("sf0.001")))


def test_projection_prunes_the_scan(spark):
    plan = _plan(checks.approved_before_purchase(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "order_status" not in scan and "order_delivered_customer_date" not in scan


@pytest.mark.parametrize("name", ["clean_customers", "clean_sellers", "items_missing_required"])
def test_row_level_jobs_stay_in_generated_code(spark, name):
    module = silver if name.startswith("clean_") else checks
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    operators = [line.strip() for line in plan.splitlines() if "FileScan" not in line and line.strip()]
    assert operators and all(line.lstrip("+- :").startswith("*(") for line in operators), plan


def test_numbered_lines_are_shuffled_once(spark):
    items = spark.createDataFrame([], RAW_SCHEMAS["raw_order_items"])
    lines = cleaning.consolidate_lines(items, in_order=True)
    ordered = lines.orderBy(*[F.col(c).asc_nulls_first() for c in cleaning._LINE_ORDER])
    plan = _plan(ordered)
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_key_rules_read_each_table_once(spark):
    feeds = RawFeeds.of(RawTables(spark, data_dir("sf0.001")))
    plan = _plan(key_rule_counts(feeds, SilverFrames.from_raw(feeds, keyed_payments=False)))
    scans = re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan)
    assert sorted(scans) == sorted(n for n in RAW_SCHEMAS if n not in ("raw_geolocation", "raw_reviews")), plan


def test_cube_sends_short_digests_for_ids(spark):
    mart = spark.range(1).selectExpr(
        "cast(id AS string) AS order_id", "cast(-id AS string) AS customer_unique_id", "current_date() AS purchase_date", "'c' AS category_name", "'s' AS customer_state", "1L AS quantity", "1.0BD AS total_price"
    )
    assert _plan(R.sales_cube(mart)).count("unhex(md5(") >= 2
