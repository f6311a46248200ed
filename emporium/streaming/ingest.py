"""Stream raw order rows into bronze, keeping each distinct row once.

Rows equal in every column (NULL equal to NULL) are kept once across all
batches; different versions of an order all stay.  There is no watermark:
late rows are never dropped, so the de-duplication state holds one entry per
distinct row.  The state keeps a 32-byte SHA-256 digest of the row's JSON
form (NULLs written out, so NULL and the text "null" differ) instead of the
row itself.  On a large stream, also run it with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming.sources import file_stream


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the row's JSON form with NULL fields kept, as 32 bytes."""
    as_json = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(as_json, 256))


def ingest_orders(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``source_folder`` into the Parquet folder ``target``."""
    schema = RAW_SCHEMAS["raw_orders"]
    rows = file_stream(spark, source_folder, schema, file_glob, max_files_per_trigger)
    names = schema.fieldNames()
    distinct = rows.withColumn("_row_digest", row_digest(names)).dropDuplicates(["_row_digest"]).select(*names)
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
