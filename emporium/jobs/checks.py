"""Data-quality check jobs over the raw feeds of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import checks
from emporium.sources.raw import RawTables

# Shipping limits at or after this zone-less instant are reported as future dates.
FUTURE_SHIPPING_AS_OF = "2025-01-01 00:00:00"


def approved_before_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.approved_before_purchase(RawTables(spark, source_dir).orders)


def delivered_before_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.delivered_before_purchase(RawTables(spark, source_dir).orders)


def negative_delivery_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.negative_delivery_days(RawTables(spark, source_dir).orders)


def carrier_before_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.carrier_before_purchase(RawTables(spark, source_dir).orders)


def carrier_shift_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.carrier_shift_preview(RawTables(spark, source_dir).orders)


def unapproved_not_canceled(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unapproved_not_canceled(RawTables(spark, source_dir).orders)


def unapproved_created(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unapproved_created(RawTables(spark, source_dir).orders)


def invoiced_not_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invoiced_not_shipped(RawTables(spark, source_dir).orders)


def received_without_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.received_without_carrier(RawTables(spark, source_dir).orders)


def delivered_without_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.delivered_without_date(RawTables(spark, source_dir).orders)


def undelivered_after_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.undelivered_after_cleaning(RawTables(spark, source_dir).orders)


def orders_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.orders_missing_required(RawTables(spark, source_dir).orders)


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_order_ids(RawTables(spark, source_dir).orders)


def invalid_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_price(RawTables(spark, source_dir).order_items)


def invalid_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.invalid_freight(RawTables(spark, source_dir).order_items)


def future_shipping_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.future_shipping_limits(
        RawTables(spark, source_dir).order_items, as_of=FUTURE_SHIPPING_AS_OF
    )


def shipping_limit_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.shipping_limit_range(RawTables(spark, source_dir).order_items)


def items_missing_required(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.items_missing_required(RawTables(spark, source_dir).order_items)


def multi_item_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.multi_item_orders(RawTables(spark, source_dir).order_items)


def nonpositive_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.nonpositive_measures(RawTables(spark, source_dir).products)


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.duplicate_product_ids(RawTables(spark, source_dir).products)


def products_without_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.products_without_category(RawTables(spark, source_dir).products)


def category_fill_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.category_fill_counts(RawTables(spark, source_dir).products)


def translated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return checks.translated_products(raw.products, raw.category_names)


def translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return checks.translation_coverage(raw.products, raw.category_names)


def categories_not_in_english(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return checks.categories_not_in_english(raw.products, raw.category_names)


def untranslated_products(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return checks.untranslated_products(raw.products, raw.category_names)


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return checks.untranslated_categories(raw.products, raw.category_names)
