"""Jobs that check addresses and the next delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.drift import drift
from emporium.plans import deliveries
from emporium.sources.raw import NEXT_TABLES, RawTables, read_raw


def city_spelling_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    typed = spark.read.parquet(f"{source_dir.rstrip('/')}/typed_addresses.parquet")
    feeds = [(raw.customers, "customer_"), (raw.sellers, "seller_"), (raw.geolocation, "geolocation_"), (typed, "")]
    return deliveries.city_spelling_groups([(df, F.col(f"{prefix}city"), F.col(f"{prefix}state")) for df, prefix in feeds])


def delivery_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the next delivery that are distributed differently from the loaded feeds."""
    loaded = lambda table: read_raw(spark, source_dir, table.replace("next_", "raw_"))
    return drift({t.removeprefix("next_"): (loaded(t), read_raw(spark, source_dir, t)) for t in NEXT_TABLES})
