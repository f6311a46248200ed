"""What has to be taken from and added to one table to get another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of only one of two tables with the same columns, with ``change`` ``removed`` or ``added``.

    Rows are the same if all columns are equal, NULL equal to NULL.  A row that one side has more
    often is returned as often as it has it more.  Both sides are counted together, so rows are
    shuffled once.
    """
    signed = before.withColumn("__more", F.lit(-1)).unionByName(after.withColumn("__more", F.lit(1)))
    left = signed.groupBy(*before.columns).agg(F.sum("__more").alias("__more")).where("__more <> 0")
    times = F.explode(F.array_repeat(F.when(F.col("__more") < 0, "removed").otherwise("added"), F.abs("__more").cast("int")))
    return left.select(*before.columns, times.alias("change"))
