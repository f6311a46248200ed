"""Analytic report jobs over the raw feeds of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import sketches
from emporium.plans import analytics as A
from emporium.plans import gold, silver
from emporium.sources.raw import RawTables


def _lines(raw: RawTables) -> DataFrame:
    """Consolidated order lines, for reports that count lines."""
    return silver.consolidate_lines(raw.order_items)


def _units(raw: RawTables) -> DataFrame:
    """Unit rows as lines of quantity 1: same sums and distinct counts, no consolidation shuffle."""
    return silver.unit_lines(raw.order_items)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    facts = gold.fact_orders(silver.clean_orders(raw.orders), _units(raw))
    return A.monthly_revenue(facts)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    dim = gold.dim_product(silver.clean_products(raw.products, raw.category_names))
    return A.revenue_by_category(_lines(raw), dim)


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.seller_performance(_units(RawTables(spark, source_dir)))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_sellers_by_revenue(_units(RawTables(spark, source_dir)))


def top_sellers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.top_sellers_per_state(_units(raw), silver.clean_sellers(raw.sellers))


def delivery_delay_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.delivery_delay_by_state(silver.clean_orders(raw.orders), silver.clean_customers(raw.customers))


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_type_mix(silver.typed_payments(RawTables(spark, source_dir).payments))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.repeat_customers(silver.clean_orders(raw.orders), silver.clean_customers(raw.customers))


def order_basket_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.order_basket_size(_units(RawTables(spark, source_dir)))


def state_freight_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.state_freight_flows(
        _units(raw),
        silver.clean_orders(raw.orders),
        silver.clean_customers(raw.customers),
        silver.clean_sellers(raw.sellers),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.customer_cohort_retention(silver.clean_orders(raw.orders), silver.clean_customers(raw.customers))


def review_score_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return A.review_score_by_delivery(raw.reviews, silver.clean_orders(raw.orders))


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.zip_centroids(RawTables(spark, source_dir).geolocation)


def approx_distinct_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct persons per customer state (HyperLogLog++)."""
    customers = silver.clean_customers(RawTables(spark, source_dir).customers)
    return sketches.approx_distinct(customers, ["customer_state"], "customer_unique_id", "buyers")


def approx_distinct_products_per_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct products each seller sold, counted exactly.

    Most sellers have few products, so distinct pairs take less memory than a sketch per seller.
    """
    return A.distinct_products_per_seller(RawTables(spark, source_dir).order_items)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of purchase-to-receipt days per purchase year."""
    orders = silver.clean_orders(RawTables(spark, source_dir).orders)
    purchase = F.col("order_purchase_timestamp")
    received = F.col("order_delivered_customer_date")
    done = orders.where(purchase.isNotNull() & received.isNotNull())
    days = F.timestamp_diff("SECOND", purchase, received) / F.lit(86400.0)
    return sketches.approx_quantiles(
        done, [F.year(purchase).alias("purchase_year")], days, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least 0.5% of all units sold."""
    return sketches.heavy_hitters(_units(RawTables(spark, source_dir)), "product_id", "quantity", 0.005, "units")
