"""Silver and gold jobs computed straight from the raw feeds of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import gold, silver
from emporium.sources.raw import RawTables


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_customers(RawTables(spark, source_dir).customers)


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_sellers(RawTables(spark, source_dir).sellers)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_orders(RawTables(spark, source_dir).orders)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return silver.clean_products(raw.products, raw.category_names)


def consolidate_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.consolidate_order_items(RawTables(spark, source_dir).order_items)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver.clean_payments(RawTables(spark, source_dir).payments)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_customer(clean_customers(spark, source_dir))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.dim_product(clean_products(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order facts.  Line totals per order are sums, so unit rows feed them without consolidating."""
    raw = RawTables(spark, source_dir)
    return gold.fact_orders(silver.clean_orders(raw.orders), silver.unit_lines(raw.order_items))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.fact_order_items(silver.consolidate_lines(RawTables(spark, source_dir).order_items))
