"""Hot keys: one seller and product hold a third of the item rows, a third of orders have no id.

Results must equal brute force, and the plans must combine on the map side
before the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.operators import sketches
from emporium.plans import analytics, silver
from emporium.plans import validation as V
from emporium.sources.raw import RAW_SCHEMAS

N = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    ids = spark.range(N)
    hot = (F.col("id") % 3) == 0
    items = ids.select(
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit("o"), (F.col("id") % 700).cast("string"))).alias("order_id"),
        (F.col("id") % 4 + 1).alias("order_item_id"),
        F.when(hot, F.lit("hot_product")).otherwise(F.concat(F.lit("p"), (F.col("id") % 90).cast("string"))).alias("product_id"),
        F.when(hot, F.lit("hot_seller")).otherwise(F.concat(F.lit("s"), (F.col("id") % 40).cast("string"))).alias("seller_id"),
        F.lit("2022-03-01 10:00:00").alias("shipping_limit_date"),
        F.when(hot, F.lit(10.0)).otherwise((F.col("id") % 50).cast("double") + 0.25).alias("price"),
        F.lit(1.5).alias("freight_value"),
    )
    items = items.select(*[F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["raw_order_items"].fields])
    orders = spark.range(700).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.concat(F.lit("o"), F.col("id").cast("string"))).alias("order_id"),
        F.concat(F.lit("c"), (F.col("id") % 50).cast("string")).alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        F.lit("2022-03-01 09:00:00").alias("order_purchase_timestamp"),
        F.lit("2022-03-01 09:30:00").alias("order_approved_at"),
        F.lit(None).cast("string").alias("order_delivered_carrier_date"),
        F.lit(None).cast("string").alias("order_delivered_customer_date"),
        F.lit("2022-03-20 00:00:00").alias("order_estimated_delivery_date"),
    )
    return items, orders


def test_seller_performance_with_a_hot_seller(skewed):
    items, _ = skewed
    lines = silver.consolidate_lines(items)
    got = {r["seller_id"]: r for r in analytics.seller_performance(lines).collect()}
    pdf = items.toPandas()
    hot = pdf[pdf.seller_id == "hot_seller"]
    assert got["hot_seller"]["units"] == len(hot)
    assert got["hot_seller"]["distinct_orders"] == hot.order_id.dropna().nunique()
    assert got["hot_seller"]["revenue"] == Decimal("10.00") * len(hot)
    assert sum(r["units"] for r in got.values()) == N


def test_heavy_hitter_finds_the_hot_product(skewed):
    items, _ = skewed
    got = {r[0]: r[1] for r in sketches.heavy_hitters(silver.consolidate_lines(items), "product_id", "quantity", 0.005, "units").collect()}
    assert got["hot_product"] == N // 3


def test_foreign_keys_and_facts_with_null_keys(spark, skewed):
    items, orders = skewed
    lines = silver.consolidate_lines(items)
    clean = silver.clean_orders(orders)
    orphans = V.foreign_key_violations(
        V.SilverFrames(
            customer=clean.select("customer_id").distinct().withColumn("customer_unique_id", F.lit("u")),
            orders=clean,
            products=spark.createDataFrame([], "product_id string"),
            sellers=lines.select("seller_id").distinct(),
            order_lines=lines,
            orders_payments=spark.createDataFrame([], "order_id string, payment_type string"),
        )
    )
    pdf_items = items.toPandas()
    order_ids = set(orders.toPandas().order_id.dropna())
    line_keys = pdf_items.dropna(subset=["order_id"]).drop_duplicates(
        ["order_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    )
    expected = int((~line_keys.order_id.isin(order_ids)).sum())
    assert orphans.where(F.col("relation") == "order_items.order_id").count() == expected
    from emporium.plans.gold import fact_orders

    facts = fact_orders(clean, lines)
    null_group = facts.where(F.col("order_id").isNull()).collect()
    assert all(r["total_order_value"] is None for r in null_group)


def test_line_aggregation_combines_before_the_shuffle(skewed):
    items, _ = skewed
    plan = analytics.seller_performance(silver.consolidate_lines(items))._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.rfind("Exchange")
    assert "partial_count(1)" in plan[first_exchange:]


def test_latest_version_of_a_hot_key_combines_before_the_shuffle(spark):
    from emporium.operators.merge import latest_by_key

    rows = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("key"),
        F.col("id").cast("string").alias("value"),
        F.col("id").alias("seq"),
    )
    latest = latest_by_key(rows, "key", [F.col("seq")], ["key", "value"])
    got = {r["key"]: r["value"] for r in latest.collect()}
    assert got["hot"] == str(max(i for i in range(N) if i % 3 == 0))
    assert len(got) == 1 + sum(1 for i in range(N) if i % 3)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan[plan.rfind("Exchange"):]


@pytest.fixture
def without_broadcasts(spark):
    """Small partitions and no broadcast joins, so that adaptive execution has hot keys to split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in saved.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_orphans_of_a_hot_seller_are_split_over_tasks(spark, without_broadcasts):
    from emporium.operators import constraints

    rows = 200_000
    child = spark.range(rows, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.sha1(F.col("id").cast("string"))).alias("seller_id")
    )
    parent = spark.range(1000).select(F.sha1(F.concat(F.lit("s"), F.col("id").cast("string"))).alias("seller_id"))
    orphans = constraints.foreign_key_violations(child.repartition(8), parent, "seller_id", "seller_id", "items.seller_id")
    tasks = orphans.withColumn("task", F.spark_partition_id()).where("key_value = 'hot'").groupBy("task").count().collect()
    assert sum(t["count"] for t in tasks) == rows // 2
    assert max(t["count"] for t in tasks) < rows // 4
    assert constraints.count_orphans(child, parent, "seller_id", "seller_id").head()[0] == rows


def test_orders_without_an_id_stay_out_of_the_join(spark, skewed, without_broadcasts):
    from emporium.plans.gold import fact_orders

    items, orders = skewed
    facts = fact_orders(silver.clean_orders(orders.checkpoint()), silver.unit_lines(items))
    facts.collect()
    plan = facts._jdf.queryExecution().executedPlan().toString()
    assert "isnotnull(order_id" in plan and "isnull(order_id" in plan


def test_keys_over_many_partitions_cost_the_driver_little(spark):
    from emporium.operators.keys import surrogate_keys

    rows = spark.range(40_000, numPartitions=2000)
    keyed = surrogate_keys(rows, "key")
    assert keyed.selectExpr("min(key)", "max(key)", "count(DISTINCT key)").head()[:] == (1, 40_000, 40_000)
    assert len(keyed._jdf.queryExecution().analyzed().toString()) < 5000
