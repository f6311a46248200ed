"""Jobs on competitors' prices, open orders and near sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import analytics, silver
from emporium.plans import sellers as S
from emporium.sources.raw import RawTables


def competitor_price_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return S.competitor_price_as_of(silver.consolidate_order_items(raw.order_items), silver.clean_orders(raw.orders))


def open_orders_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return S.open_orders_peak(silver.clean_orders(raw.orders), silver.unit_lines(raw.order_items))


def nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return S.nearest_sellers(
        silver.clean_customers(raw.customers), silver.clean_sellers(raw.sellers), analytics.zip_centroids(raw.geolocation)
    )
