"""Warehouse refresh jobs over one source folder.

The layer tables live under ``<spark.sql.warehouse.dir>/emporium`` in the
catalog schemas ``bronze``, ``silver`` and ``gold``; each job replaces its
tables, so running a job again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans import warehouse as W
from emporium.session import warehouse_dir
from emporium.sources.catalog import Warehouse
from emporium.sources.catalog import create_layers as _create_layers
from emporium.sources.raw import RAW_SCHEMAS, read_raw


def default_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, f"{warehouse_dir(spark)}/emporium")


def create_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = default_warehouse(spark)
    return _create_layers(wh, reset=False)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = default_warehouse(spark)
    _create_layers(wh)
    return W.load_bronze(wh, W.parquet_sources(spark, source_dir))


def _raw_as_bronze(spark: SparkSession, source_dir: str) -> W.BronzeFrames:
    return W.BronzeFrames.from_frames({name: read() for name, read in W.parquet_sources(spark, source_dir).items()})


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver refresh in report mode from the raw content of ``source_dir``."""
    wh = default_warehouse(spark)
    _create_layers(wh)
    return W.load_silver(wh, _raw_as_bronze(spark, source_dir), on_violation="report")


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = default_warehouse(spark)
    _create_layers(wh)
    W.load_silver(wh, _raw_as_bronze(spark, source_dir), on_violation="report")
    return W.publish_gold(wh)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = default_warehouse(spark)
    return W.refresh_warehouse(wh, W.parquet_sources(spark, source_dir))


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver, then return the newest load record of each layer and table."""
    wh = default_warehouse(spark)
    _create_layers(wh)
    W.load_bronze(wh, W.parquet_sources(spark, source_dir))
    W.load_silver(wh, on_violation="report")
    return W.latest_loads(wh)


def _next_delivery(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The next delivery by bronze table; of each order only the version that arrived last."""
    orders = spark.read.parquet(f"{source_dir.rstrip('/')}/next_orders.parquet")
    last = orders.groupBy("order_id").agg(F.max_by(F.struct(*RAW_SCHEMAS["raw_orders"].fieldNames()), "arrival_no").alias("last"))
    return {
        "customers": read_raw(spark, source_dir, "next_customers"),
        "orders": last.select("last.*"),
        "order_items": read_raw(spark, source_dir, "next_order_items"),
        "order_payments": read_raw(spark, source_dir, "next_payments"),
    }


def apply_next_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then merge the next delivery into it; returns the order facts afterwards."""
    wh = default_warehouse(spark)
    W.refresh_warehouse(wh, W.parquet_sources(spark, source_dir))
    return W.apply_delivery(wh, _next_delivery(spark, source_dir))


def fact_orders_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, merge the next delivery into it, and return the order facts that this removed and added."""
    wh = default_warehouse(spark)
    W.refresh_warehouse(wh, W.parquet_sources(spark, source_dir))
    W.forget_delivery(wh, "next")
    return W.record_changes(wh, _next_delivery(spark, source_dir), "next")
