"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir


def rows_below(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: how many rows have a strictly smaller ``value``; NULLs are below all others.

    Rows are counted per distinct value, the values are range-partitioned and sorted, and running
    totals within each partition meet the totals of the partitions before it.
    """
    checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(value).alias("__value")).agg(F.count(F.lit(1)).alias("__n"))
    ordered = counts.repartitionByRange(F.col("__value").asc_nulls_first())
    placed = ordered.withColumn("__part", F.spark_partition_id()).checkpoint()
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough to broadcast and to sort in one task at any data size.
    totals = placed.groupBy(F.col("__part").alias("__of")).agg(F.sum("__n").alias("__total"))
    totals = F.broadcast(totals.select("__of", F.coalesce(F.sum("__total").over(before("__of")), F.lit(0)).alias("__before")))
    within = Window.partitionBy("__part").orderBy(F.col("__value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = placed.withColumn("__within", F.coalesce(F.sum("__n").over(within), F.lit(0))).join(totals, F.col("__part") == F.col("__of"))
    below = below.select("__value", (F.col("__before") + F.col("__within")).alias(name))
    return df.join(below, F.col(value).eqNullSafe(F.col("__value"))).drop("__value")
