"""Approximate aggregates with bounded per-group state.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``): fixed-size
  registers per group, merged across tasks.
* Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
  whose answers are values of the data within a rank error of 1/accuracy.
* Heavy hitters are found with a map-side combined count and a threshold on
  the total, which is exact and needs no candidate cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation used for distinct counts (about 12 KiB per group).
DISTINCT_RSD = 0.01

# Rank accuracy of quantiles: errors within 1/QUANTILE_ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, groups: Sequence[str], column: str, name: str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.approx_count_distinct(column, rsd=DISTINCT_RSD).cast("long").alias(name)
    )


def approx_quantiles(
    df: DataFrame, groups: Sequence[Column | str], value: Column, probabilities: dict[str, float]
) -> DataFrame:
    names = list(probabilities)
    q = F.percentile_approx(value, [probabilities[n] for n in names], QUANTILE_ACCURACY)
    agg = df.groupBy(*groups).agg(q.alias("__q"))
    keys = [c for c in agg.columns if c != "__q"]
    return agg.select(*keys, *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, weight: str, min_share: float, name: str) -> DataFrame:
    """Keys whose summed ``weight`` is at least ``min_share`` of the total weight.

    The total (NULL keys included) is a scalar subquery, computed once and
    broadcast as a single value; the per-key sums combine on the map side.
    """
    total = df.select(F.sum(weight)).scalar()
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(weight).cast("long").alias(name))
    )
    return per_key.where(F.col(name) >= F.lit(min_share) * total)
