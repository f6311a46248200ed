"""Running goods revenue and units per shipping-limit day from a stream of item rows.

Every row counts, late or repeated, so there is no watermark; the state is one
row per day.  Each micro-batch replaces the result folder with the complete,
small table of days, so re-running a batch after a failure writes the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.money import TOTAL, to_money
from emporium.functions.times import parse_time
from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming.sources import file_stream


def daily_totals(items: DataFrame) -> DataFrame:
    """Units, revenue and freight per calendar day of the parsed shipping limit."""
    day = F.to_date(parse_time("shipping_limit_date"))
    return (
        items.where(day.isNotNull())
        .groupBy(day.alias("ship_date"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum(to_money("price")).cast(TOTAL).alias("revenue"),
            F.sum(to_money("freight_value")).cast(TOTAL).alias("freight"),
        )
    )


def stream_daily_revenue(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    items = file_stream(spark, source_folder, RAW_SCHEMAS["raw_order_items"], file_glob, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        daily_totals(items)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
