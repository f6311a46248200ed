"""Catalog layers and table sinks.

Layer tables are external Parquet tables.  Every write goes to a new folder
under the table's place in the warehouse root, and the catalog table is pointed
at it once it is complete.  Readers that opened the table before keep the files
they know, and several refreshes can run at once; the last one to finish is
current.  Folders of earlier writes stay until the owner of the storage expires
them.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Warehouse:
    """Where the three layers live: a root folder and one catalog schema per layer."""

    spark: SparkSession
    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def name(self, layer: str, table: str) -> str:
        return f"{getattr(self, layer)}.{table}"

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))


def create_layers(wh: Warehouse, reset: bool = False, silver_schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Create the three schemas if missing; with ``reset``, recreate empty silver tables.

    Returns the catalog listing of the layer schemas.
    """
    spark = wh.spark
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {getattr(wh, layer)}")
    if reset:
        for table, schema in (silver_schemas or {}).items():
            spark.sql(f"DROP TABLE IF EXISTS {wh.name('silver', table)}")
            replace_table(spark.createDataFrame([], schema), wh.name("silver", table), wh.location("silver", table))
    return spark.sql("SHOW SCHEMAS").where(
        F.col("namespace").isin(wh.bronze, wh.silver, wh.gold)
    )


@dataclass(frozen=True)
class Written:
    """A complete copy of a table that the catalog does not show yet."""

    folder: str
    schema: T.StructType
    rows: int


def write_version(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> Written:
    """Write ``df`` to a new folder under ``location``.

    The row count is observed while writing, so the data is read once.  Ids are most of the bytes, and
    hexadecimal text takes about half the room with Zstandard that it takes with Snappy.
    """
    obs = Observation()
    folder = f"{location}/v-{uuid.uuid4().hex}"
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    return Written(folder, df.schema, int(obs.get["rows"]))


# Threads of one session share its catalog, where a table is looked up and then changed.
_CATALOG = threading.RLock()


def show_version(spark: SparkSession, name: str, written: Written) -> None:
    """Point catalog table ``name`` at a written version.

    A table whose columns stay is only given the new location, so it is there
    for readers throughout.
    """
    columns = lambda schema: [(f.name, f.dataType) for f in schema]
    with _CATALOG:
        if spark.catalog.tableExists(name):
            if columns(spark.table(name).schema) == columns(written.schema):
                escaped = written.folder.replace("'", "\\'")
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{escaped}'")
                spark.catalog.refreshTable(name)
                return
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=written.folder, source="parquet", schema=written.schema)


def replace_view(spark: SparkSession, statement: str) -> None:
    """Run a ``CREATE OR REPLACE VIEW`` statement; two at once for one view would fail."""
    with _CATALOG:
        spark.sql(statement)


def replace_table(df: DataFrame, name: str, location: str) -> int:
    """Make ``df`` the content of table ``name``, whose versions lie under ``location``; returns its rows."""
    written = write_version(df, location)
    show_version(df.sparkSession, name, written)
    return written.rows


def append_rows(df: DataFrame, name: str) -> None:
    """Add rows to table ``name``, whose columns they must have; the files it has stay as they are."""
    df.write.format("parquet").mode("append").option("compression", "zstd").saveAsTable(name)


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Point catalog table ``name`` at the Parquet folder ``location`` (data is not copied).

    Streaming sink folders keep a commit log; reads through the table see only
    committed files.
    """
    escaped = location.replace("'", "\\'")
    with _CATALOG:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{escaped}'")
        return spark.table(name)


def replace_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a database table's schema and rows over JDBC, for a database target."""
    df.write.jdbc(url=url, table=table, mode="overwrite", properties=properties or {})


LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded", T.BooleanType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("columns_loaded", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("duration_seconds", T.DoubleType()),
    ]
)


@dataclass
class Stopwatch:
    """Measures a block: ``elapsed`` seconds and the wall-clock ``finished_at``."""

    started: float = 0.0
    elapsed: float = 0.0
    finished_at: dt.datetime | None = None

    def __enter__(self) -> Stopwatch:
        self.started = time.perf_counter()
        return self

    def __exit__(self, *exc) -> None:
        self.elapsed = time.perf_counter() - self.started
        self.finished_at = dt.datetime.now()


def append_load_log(wh: Warehouse, records: list[tuple]) -> DataFrame:
    """Append load records (rows of ``LOAD_LOG_SCHEMA``) to ``bronze.load_log``; returns them.

    Each call writes a folder of its own within the log, so loads that end at
    the same time do not disturb each other.  The catalog table is declared over
    the whole log, so a new session whose catalog is empty keeps the earlier
    records instead of starting the table afresh.
    """
    spark = wh.spark
    df = spark.createDataFrame(records, LOAD_LOG_SCHEMA)
    location = wh.location("bronze", "load_log")
    df.write.parquet(f"{location}/load-{uuid.uuid4().hex}")
    name = wh.name("bronze", "load_log")
    with _CATALOG:
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, path=location, source="parquet", schema=LOAD_LOG_SCHEMA, recursiveFileLookup="true"
            )
        spark.catalog.refreshTable(name)
    return df
