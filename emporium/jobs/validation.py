"""Constraint jobs over the silver frames built from one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import silver
from emporium.plans import validation as V
from emporium.sources.raw import RawTables


def _feeds(spark: SparkSession, source_dir: str) -> V.RawFeeds:
    return V.RawFeeds.of(RawTables(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.primary_key_violations(V.SilverFrames.from_raw(_feeds(spark, source_dir), keyed_payments=False))


def unique_customer_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.unique_customer_violations(silver.clean_customers(RawTables(spark, source_dir).customers))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.foreign_key_violations(V.SilverFrames.from_raw(_feeds(spark, source_dir), keyed_payments=False))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = V.SilverFrames.from_raw(_feeds(spark, source_dir), keyed_payments=False)
    return V.domain_violations(s.orders, s.orders_payments)


def installment_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    s = V.SilverFrames.from_raw(_feeds(spark, source_dir), keyed_payments=False)
    return V.installment_violations(s.orders_payments)


def type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.type_violations(_feeds(spark, source_dir))


def silver_validation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per silver table and rule over the silver frames built from the raw feeds."""
    return V.validation_summary(_feeds(spark, source_dir))


def orphan_line_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return V.orphan_line_products(
        silver.consolidate_lines(raw.order_items), silver.clean_products(raw.products, raw.category_names)
    )
