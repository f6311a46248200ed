"""Streaming and incremental jobs over one source folder.

Each job keeps its output and its stream checkpoint in a folder named after
the job and the source folder, under ``<spark.sql.warehouse.dir>/emporium_streams``.
Calling a job again resumes its stream from the checkpoint: files already
processed are not read again and files that arrived since are added.  If a
processed file was replaced, the job starts anew from the present files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.jobs.warehouse import default_warehouse
from emporium.plans import quarantine
from emporium.session import warehouse_dir
from emporium.sources.catalog import create_layers, register_table
from emporium.sources.raw import RAW_SCHEMAS, read_raw
from emporium.streaming.daily_revenue import stream_daily_revenue
from emporium.streaming.ingest import ingest_orders
from emporium.streaming.sources import run_until_caught_up
from emporium.streaming.state import Feed, stream_folder
from emporium.streaming.stuck_orders import MARKS, follow_orders, stuck_orders
from emporium.streaming.upsert import KeyedSnapshots, upsert_orders


# Version of each stream's state and output layout.  A change that a stream
# could not resume from (a different de-duplication key, new state columns)
# bumps the version, so the job starts a new checkpoint instead of failing.
STREAM_VERSIONS = {
    "orders_stream_ingest": 3,
    "items_stream_daily_revenue": 2,
    "incremental_orders_upsert": 2,
    "stuck_orders_stream": 1,
}


def _stream(spark: SparkSession, job: str, source_dir: str, name: str) -> tuple[str, Feed]:
    """Output and checkpoint folder of ``job``, and the feed it reads."""
    feed = Feed.find(spark, source_dir, name)
    return stream_folder(spark, f"{warehouse_dir(spark)}/emporium_streams/{job}/v{STREAM_VERSIONS[job]}", feed), feed


def orders_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw orders into ``bronze.orders_stream``, each distinct row once."""
    run, feed = _stream(spark, "orders_stream_ingest", source_dir, "raw_orders")
    q = ingest_orders(spark, feed.folder, f"{run}/bronze_orders", f"{run}/checkpoint", file_glob=feed.file_glob)
    run_until_caught_up(q)
    wh = default_warehouse(spark)
    create_layers(wh)
    return register_table(spark, wh.name("bronze", "orders_stream"), f"{run}/bronze_orders")


def items_stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw item rows into running units, revenue and freight per shipping day."""
    run, feed = _stream(spark, "items_stream_daily_revenue", source_dir, "raw_order_items")
    q = stream_daily_revenue(spark, feed.folder, f"{run}/daily", f"{run}/checkpoint", file_glob=feed.file_glob)
    run_until_caught_up(q)
    return spark.read.parquet(f"{run}/daily").select(
        "ship_date", "units", "revenue", "freight"
    )


def incremental_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream raw orders into a keyed current-orders table; the last arriving version wins."""
    run, feed = _stream(spark, "incremental_orders_upsert", source_dir, "raw_orders")
    table = KeyedSnapshots(spark, f"{run}/current_orders")
    q = upsert_orders(spark, feed.folder, table, f"{run}/checkpoint", file_glob=feed.file_glob)
    run_until_caught_up(q)
    versions = table.versions()
    if not versions:
        return spark.createDataFrame([], RAW_SCHEMAS["raw_orders"])
    wh = default_warehouse(spark)
    create_layers(wh)
    return register_table(spark, wh.name("bronze", "current_orders"), f"{table.path}/v={versions[-1]}")


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw orders into valid rows and a quarantine with the first rule each breaks."""
    wh = default_warehouse(spark)
    create_layers(wh)
    written = quarantine.write_split(wh, read_raw(spark, source_dir, "raw_orders"))
    return written.select("order_id", "reason")


def stuck_orders_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the loaded and the next orders; list those invoiced but not handed over within seven days."""
    feeds = [Feed.find(spark, source_dir, name) for name in ("raw_orders", "next_orders")]
    both = Feed(source_dir, "", frozenset().union(*[f.files for f in feeds]))
    run = stream_folder(spark, f"{warehouse_dir(spark)}/emporium_streams/stuck_orders_stream/v{STREAM_VERSIONS['stuck_orders_stream']}", both)
    run_until_caught_up(follow_orders(spark, feeds, f"{run}/orders", f"{run}/checkpoint"))
    return stuck_orders(spark.read.schema(MARKS).parquet(f"{run}/orders"), days=7)
