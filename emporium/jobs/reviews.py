"""Jobs over customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import reviews
from emporium.sources.raw import RawTables


def complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.complaint_words(RawTables(spark, source_dir).reviews)
