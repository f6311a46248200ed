"""Job that loads CSV exports without declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.jobs.warehouse import default_warehouse
from emporium.plans import exports
from emporium.sources.catalog import create_layers


def untyped_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = default_warehouse(spark)
    create_layers(wh)
    return exports.load_untyped(wh, spark.read.parquet(f"{source_dir.rstrip('/')}/csv_exports.parquet"))
