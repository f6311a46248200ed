"""Orders that were invoiced but not handed to the carrier in time, followed as a stream of order events.

What matters of an order are the earliest invoice, the earliest hand-over and whether it was canceled.
These merge in any order, so each micro-batch writes them for its own orders alone, and the list
merges the batches when it is read.  A batch that runs again after a failure replaces what it wrote,
late news counts however old it is, and no state grows in the executors' memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.text import is_status
from emporium.functions.times import parse_time
from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming.sources import file_stream
from emporium.streaming.state import Feed

MARKS = "order_id string, invoiced_at timestamp_ntz, handed_over_at timestamp_ntz, canceled boolean, last_purchase timestamp_ntz"


def _merged(marks: DataFrame) -> DataFrame:
    return marks.groupBy("order_id").agg(
        F.min("invoiced_at").alias("invoiced_at"),
        F.min("handed_over_at").alias("handed_over_at"),
        F.bool_or("canceled").alias("canceled"),
        F.max("last_purchase").alias("last_purchase"),
    )


def order_marks(events: DataFrame) -> DataFrame:
    """One row per order of ``events`` with what the list needs to know; rows without an id share one."""
    carrier, approved = parse_time("order_delivered_carrier_date"), parse_time("order_approved_at")
    return _merged(
        events.select(
            "order_id",
            F.when(is_status("order_status", "invoiced") & carrier.isNull(), approved).alias("invoiced_at"),
            carrier.alias("handed_over_at"),
            F.coalesce(is_status("order_status", "canceled"), F.lit(False)).alias("canceled"),
            parse_time("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def stuck_orders(marks: DataFrame, days: int) -> DataFrame:
    """Orders invoiced at least ``days`` before the latest purchase, not canceled, and not handed over by then."""
    clock = F.broadcast(marks.agg(F.max("last_purchase").alias("clock")))
    deadline = F.col("invoiced_at") + F.make_dt_interval(F.lit(days))
    overdue = (deadline <= F.col("clock")) & (F.col("handed_over_at").isNull() | (F.col("handed_over_at") > deadline))
    known = _merged(marks.where(F.col("order_id").isNotNull())).where(~F.col("canceled"))
    return known.join(clock).where(overdue).select("order_id", "invoiced_at", "handed_over_at")


def follow_orders(
    spark: SparkSession, feeds: list[Feed], target: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Stream the events of all ``feeds``; each batch writes its orders to ``target``."""
    schema = RAW_SCHEMAS["raw_orders"]
    events = reduce(DataFrame.unionByName, [file_stream(spark, f.folder, schema, f.file_glob, max_files_per_trigger) for f in feeds])

    def publish(batch: DataFrame, batch_id: int) -> None:
        order_marks(batch).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
