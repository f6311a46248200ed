"""Report jobs on reliability, payments, customers, baskets and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.jobs.warehouse import default_warehouse
from emporium.plans import analytics, silver, warehouse
from emporium.plans import reports as R
from emporium.sources.catalog import create_layers, replace_table
from emporium.sources.raw import RawTables, read_raw


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over the loaded feeds and the next delivery together."""
    both = lambda name: read_raw(spark, source_dir, f"raw_{name}").unionByName(read_raw(spark, source_dir, f"next_{name}"))
    return R.payment_reconciliation(
        silver.clean_orders(both("orders")), silver.unit_lines(both("order_items")), silver.typed_payments(both("payments"))
    )


def seller_late_delivery_share(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return R.seller_late_delivery_share(silver.clean_orders(raw.orders), silver.unit_lines(raw.order_items))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return R.customer_rfm_scores(
        silver.clean_orders(raw.orders), silver.clean_customers(raw.customers), silver.unit_lines(raw.order_items)
    )


def frequently_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.frequently_bought_together(RawTables(spark, source_dir).order_items)


def shipment_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return R.shipment_distances(
        silver.unit_lines(raw.order_items),
        silver.clean_orders(raw.orders),
        silver.clean_customers(raw.customers),
        silver.clean_sellers(raw.sellers),
        analytics.zip_centroids(raw.geolocation),
    )


def _sales_mart(raw: RawTables) -> DataFrame:
    return R.sales_mart(
        silver.consolidate_lines(raw.order_items),
        silver.clean_orders(raw.orders),
        silver.clean_customers(raw.customers),
        silver.clean_products(raw.products, raw.category_names),
        silver.clean_sellers(raw.sellers),
    )


def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the sales mart; returns the stored rows."""
    wh = default_warehouse(spark)
    create_layers(wh)
    return warehouse.store_sales_mart(wh, _sales_mart(RawTables(spark, source_dir)))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals of the sales mart for every choice of month, category and state."""
    return R.sales_cube(_sales_mart(RawTables(spark, source_dir)))


def person_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the table ``gold.person_address_history``; returns its stored rows."""
    raw, wh = RawTables(spark, source_dir), default_warehouse(spark)
    create_layers(wh)
    history = R.person_address_history(silver.clean_orders(raw.orders), silver.clean_customers(raw.customers))
    replace_table(history, wh.name("gold", "person_address_history"), wh.location("gold", "person_address_history"))
    return wh.table("gold", "person_address_history")
