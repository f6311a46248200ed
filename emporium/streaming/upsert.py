"""Upsert raw order rows into a keyed current-orders table.

The table is a series of Parquet snapshots ``<table>/v=<batch>``; a snapshot
is complete once its ``_SUCCESS`` marker exists, and the newest complete one
is the current table.  Each batch merges its rows with the current snapshot
(the last arriving version of every order id wins) and writes the next
snapshot, never the one it reads.  Re-running a batch after a failure
rewrites the same snapshot from the same inputs, so the result does not
depend on retries, restarts or how rows were split into batches.  Snapshots that
a stream wrote are removed once two newer ones are complete.

A table format with ``MERGE INTO`` (Delta Lake, Iceberg) would rewrite only
the files holding changed keys; without one, a batch rewrites the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.operators.merge import latest_by_key
from emporium.sources.raw import RAW_SCHEMAS
from emporium.streaming.sources import file_stream

ORDER_COLUMNS = tuple(RAW_SCHEMAS["raw_orders"].fieldNames())
ARRIVAL = ("_batch", "_file_time", "_file_path", "_row_index")


@dataclass(frozen=True)
class KeyedSnapshots:
    spark: SparkSession
    path: str
    key: str = "order_id"
    columns: tuple[str, ...] = ORDER_COLUMNS
    #: Batches written through this object, whose snapshots are its own to remove.
    own: list[int] = field(default_factory=list)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p, jvm

    def versions(self) -> list[int]:
        """Batch numbers of complete snapshots, oldest first."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        done = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name[2:]))
        return sorted(done)

    def current(self, before: int | None = None) -> DataFrame | None:
        """The newest complete snapshot (older than batch ``before`` when given)."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        return self.spark.read.schema(RAW_SCHEMAS["raw_orders"]).parquet(f"{self.path}/v={vs[-1]}")

    def merge(self, rows: DataFrame, batch: int) -> None:
        """Merge ``rows`` (with arrival columns) as batch ``batch`` into a new snapshot."""
        incoming = rows.select(
            *self.columns,
            F.lit(batch).cast("long").alias("_batch"),
            "_file_time",
            "_file_path",
            "_row_index",
        )
        base = self.current(before=batch)
        if base is not None:
            older = base.select(
                *self.columns,
                F.lit(-1).cast("long").alias("_batch"),
                F.lit(None).cast("timestamp").alias("_file_time"),
                F.lit(None).cast("string").alias("_file_path"),
                F.lit(None).cast("long").alias("_row_index"),
            )
            incoming = older.unionByName(incoming)
        merged = latest_by_key(incoming, self.key, [F.col(c) for c in ARRIVAL], self.columns)
        merged.write.mode("overwrite").parquet(f"{self.path}/v={batch}")
        if batch not in self.own:  # a batch that runs again writes its snapshot again
            self.own.append(batch)
        fs, _, jvm = self._fs()
        while len(self.own) > 2:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/v={self.own.pop(0)}"), True)


def upsert_files(
    spark: SparkSession, source_folder: str, table: KeyedSnapshots, batch: int, file_glob: str = "*.parquet"
) -> DataFrame:
    """Merge every file of ``source_folder`` into ``table`` as one batch; returns the new snapshot.

    Arrival order within the batch is file modification time, then path, then
    row position, as in the stream.
    """
    rows = (
        spark.read.schema(RAW_SCHEMAS["raw_orders"])
        .option("pathGlobFilter", file_glob)
        .parquet(source_folder)
        .select(
            *ORDER_COLUMNS,
            F.col("_metadata.file_modification_time").alias("_file_time"),
            F.col("_metadata.file_path").alias("_file_path"),
            F.col("_metadata.row_index").alias("_row_index"),
        )
    )
    table.merge(rows, batch)
    return table.current()


def upsert_orders(
    spark: SparkSession,
    source_folder: str,
    table: KeyedSnapshots,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream raw orders from ``source_folder`` and upsert each micro-batch into ``table``."""
    rows = file_stream(
        spark, source_folder, RAW_SCHEMAS["raw_orders"], file_glob, max_files_per_trigger, with_arrival=True
    )
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: table.merge(batch, batch_id)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
