"""The layered refresh: raw sources to bronze, bronze to silver, silver to gold.

* ``load_bronze`` copies each source into its bronze table unchanged (names
  trimmed) and records one audit row per source.  A source whose read or
  write fails is recorded and the others still load.
* ``load_silver`` builds the six silver frames, validates all of them and
  only then replaces the six tables.  In ``fail`` mode any violation
  raises and silver is left untouched; ``report`` mode writes and records.
  The catalog shows the new tables only after all six are written.
* ``publish_gold`` replaces the four gold views, which read current silver.
* ``refresh_warehouse`` runs the steps in dependency order.  Running it again
  after a stop reaches the same bronze, silver and gold; only the load log
  gets more rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.operators.changes import changes
from emporium.plans import gold, silver
from emporium.plans.validation import RawFeeds, SilverFrames, validation_summary
from emporium.session import checkpoint_dir
from emporium.sources.catalog import (
    Stopwatch,
    Warehouse,
    Written,
    append_load_log,
    create_layers,
    register_table,
    replace_table,
    replace_view,
    show_version,
    write_version,
)
from emporium.sources.csv import csv_scan, trim_headers
from emporium.sources.raw import RAW_SCHEMAS

# Bronze table name for each raw source.
BRONZE_NAMES = {
    "raw_customers": "customers",
    "raw_geolocation": "geolocation",
    "raw_order_items": "order_items",
    "raw_payments": "order_payments",
    "raw_reviews": "order_reviews",
    "raw_orders": "orders",
    "raw_products": "products",
    "raw_sellers": "sellers",
    "raw_category_names": "category_name_transactions",
}

SILVER_ORDER = ("customer", "orders", "products", "sellers", "order_items", "orders_payments")

class ValidationFailed(RuntimeError):
    """Raised by a ``fail``-mode silver refresh when any rule has violations."""


def parquet_sources(spark: SparkSession, source_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Readers for the nine raw sources stored as Parquet.

    Column names are trimmed, declared columns get their declared types and
    further columns stay as they are.  Reading a source that lacks a declared
    column raises.
    """
    base = source_dir.rstrip("/")
    return {
        BRONZE_NAMES[name]: (lambda n=name: _declared(spark.read.parquet(f"{base}/{n}.parquet"), RAW_SCHEMAS[n]))
        for name in RAW_SCHEMAS
    }


def _declared(source: DataFrame, schema: T.StructType) -> DataFrame:
    df = trim_headers(source)
    missing = [f.name for f in schema if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the source: {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema}
    present = {f.name: f.dataType for f in df.schema}
    cast = {name: F.col(f"`{name}`").cast(kind) for name, kind in types.items() if present[name] != kind}
    return df.withColumns(cast) if cast else df


# Feeds whose text fields hold line breaks; the files of all others can be split.
MULTI_LINE_FEEDS = ("raw_reviews",)


def csv_sources(
    spark: SparkSession,
    source_dir: str,
    file_name: str = "{name}.csv",
    multi_line: Collection[str] = MULTI_LINE_FEEDS,
) -> dict[str, Callable[[], DataFrame]]:
    """Readers for the nine raw sources exported as header CSV files or folders.

    ``file_name`` is the path of each export under ``source_dir``, with
    ``{name}`` standing for the raw table name.  ``multi_line`` names the feeds
    with line breaks inside fields, whose files are read by one task each.
    """
    base = source_dir.rstrip("/")
    return {
        BRONZE_NAMES[name]: (
            lambda n=name: csv_scan(spark, f"{base}/{file_name.format(name=n)}", RAW_SCHEMAS[n], n in multi_line)
        )
        for name in RAW_SCHEMAS
    }


# Tables written at the same time.  Each write is its own Spark job; running a
# few together keeps the executors busy while small tables finish; on a
# cluster each is still one job over all executors.
PARALLEL_WRITES = 8


def _load_one(wh: Warehouse, table: str, read: Callable[[], DataFrame]) -> tuple:
    rows = cols = error = None
    with Stopwatch() as sw:
        try:
            df = trim_headers(read())
            cols = len(df.columns)
            rows = replace_table(df, wh.name("bronze", table), wh.location("bronze", table))
        except Exception as exc:  # a failed source is recorded; the others still load
            error = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
            rows = cols = None
    return ("bronze", table, error is None, rows, cols, error, sw.finished_at, sw.elapsed)


def load_bronze(
    wh: Warehouse, sources: Mapping[str, Callable[[], DataFrame]], parallelism: int = PARALLEL_WRITES
) -> DataFrame:
    """Copy each source to ``bronze.<name>``; one audit row per source, also appended to the load log."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(_load_one, wh, table, read) for table, read in sources.items()]
        records = [f.result() for f in futures]
    logged = append_load_log(wh, records)
    return logged.drop("layer")


@dataclass(frozen=True)
class BronzeFrames:
    """Bronze content as frames: from catalog tables or straight from the raw sources."""

    feeds: RawFeeds

    @classmethod
    def from_catalog(cls, wh: Warehouse) -> BronzeFrames:
        return cls(_feeds(lambda name: wh.table("bronze", name)))

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame]) -> BronzeFrames:
        return cls(_feeds(lambda name: frames[name]))


def _feeds(get: Callable[[str], DataFrame]) -> RawFeeds:
    return RawFeeds(
        customers=get("customers"),
        orders=get("orders"),
        products=get("products"),
        category_names=get("category_name_transactions"),
        sellers=get("sellers"),
        order_items=get("order_items"),
        payments=get("order_payments"),
    )


def silver_frames(feeds: RawFeeds) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six silver frames; keyed tables are numbered only when built."""
    return {
        "customer": lambda: silver.clean_customers(feeds.customers),
        "orders": lambda: silver.clean_orders(feeds.orders),
        "products": lambda: silver.clean_products(feeds.products, feeds.category_names),
        "sellers": lambda: silver.clean_sellers(feeds.sellers),
        "order_items": lambda: silver.consolidate_order_items(feeds.order_items),
        "orders_payments": lambda: silver.clean_payments(feeds.payments),
    }


def load_silver(wh: Warehouse, bronze: BronzeFrames | None = None, on_violation: str = "fail") -> DataFrame:
    """Validate the six silver frames, write them, then show all six as the silver tables.

    Returns ``table_name``, ``rows_written`` and ``violations`` per table.
    """
    if on_violation not in ("fail", "report"):
        raise ValueError("on_violation must be 'fail' or 'report'")
    spark = wh.spark
    bronze = bronze or BronzeFrames.from_catalog(wh)
    with Stopwatch() as layer_clock:
        summary = validation_summary(bronze.feeds, SilverFrames.from_raw(bronze.feeds, keyed_payments=False))
        per_rule = summary.collect()
        per_table = {t: 0 for t in SILVER_ORDER}
        for r in per_rule:
            per_table[r["table_name"]] += int(r["violations"])
        if on_violation == "fail" and any(per_table.values()):
            raise ValidationFailed(
                "silver validation failed: "
                + ", ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in per_rule if r["violations"])
            )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {wh.silver}")
        checkpoint_dir(spark)  # resolved once, before the writer threads number their keys

        def write(table: str, build: Callable[[], DataFrame]) -> tuple[Written, tuple]:
            with Stopwatch() as sw:
                version = write_version(build(), wh.location("silver", table))
            return version, ("silver", table, True, version.rows, None, None, sw.finished_at, sw.elapsed)

        with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
            futures = [pool.submit(write, t, b) for t, b in silver_frames(bronze.feeds).items()]
            versions, records = (list(x) for x in zip(*[f.result() for f in futures]))
        for version, record in zip(versions, records):
            show_version(spark, wh.name("silver", record[1]), version)
        written = {r[1]: r[3] for r in records}
        replace_table(
            spark.createDataFrame(per_rule, summary.schema),
            wh.name("silver", "validation_summary"),
            wh.location("silver", "validation_summary"),
        )
    records.append(("silver", "*", True, sum(written.values()), None, None, layer_clock.finished_at, layer_clock.elapsed))
    append_load_log(wh, records)
    return spark.createDataFrame(
        [(t, written[t], per_table[t]) for t in SILVER_ORDER],
        "table_name string, rows_written long, violations long",
    )


def publish_gold(wh: Warehouse) -> DataFrame:
    """Create or replace the four gold views; returns each view's row count, counted when it is read."""
    spark = wh.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {wh.gold}")
    counts = []
    for view in gold.GOLD_VIEWS:
        replace_view(spark, gold.view_statement(view, wh.silver, wh.gold))
        rows = spark.table(wh.name("gold", view)).agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(rows.select(F.lit(view).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def silver_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Schemas of the six silver tables, derived from the cleaning jobs over empty inputs."""
    empty = {n: spark.createDataFrame([], s) for n, s in RAW_SCHEMAS.items()}
    feeds = BronzeFrames.from_frames({BRONZE_NAMES[k]: v for k, v in empty.items()}).feeds
    lines = silver.consolidate_lines(feeds.order_items)
    payments = silver.typed_payments(feeds.payments)
    return {
        "customer": silver.clean_customers(feeds.customers).schema,
        "orders": silver.clean_orders(feeds.orders).schema,
        "products": silver.clean_products(feeds.products, feeds.category_names).schema,
        "sellers": silver.clean_sellers(feeds.sellers).schema,
        "order_items": lines.select(F.lit(1).cast("long").alias("order_item_pk"), "*").schema,
        "orders_payments": payments.select(F.lit(1).cast("long").alias("payment_id"), "*").schema,
    }


def create_warehouse_layers(wh: Warehouse, reset: bool = False) -> DataFrame:
    """Create the layer schemas; with ``reset``, drop and recreate the six silver tables empty."""
    return create_layers(wh, reset=reset, silver_schemas=silver_schemas(wh.spark) if reset else None)


def load_audit(wh: Warehouse) -> DataFrame:
    """The load log: one row per bronze source load, per silver table and per silver layer run."""
    return wh.table("bronze", "load_log")


def latest_loads(wh: Warehouse) -> DataFrame:
    """The newest load record of each layer and table, without the wall-clock columns."""
    newest = Window.partitionBy("layer", "table_name").orderBy(F.col("finished_at").desc())
    return (
        load_audit(wh)
        .withColumn("__n", F.row_number().over(newest))
        .where(F.col("__n") == 1)
        .select("layer", "table_name", "loaded", "rows_loaded", "columns_loaded", "error")
    )


# Bronze tables that later deliveries add to, with the key that tells which rows they replace.
DELIVERY_KEYS = {
    "customers": "customer_id",
    "orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
}


def merge_delivery(existing: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """Existing rows whose key was not delivered, and all delivered rows; NULL keys replace nothing."""
    keys = delivered.select(F.col(key).alias("__delivered")).where(F.col("__delivered").isNotNull())
    kept = existing.join(keys, F.col(key) == F.col("__delivered"), "left_anti")
    return kept.unionByName(delivered, allowMissingColumns=True)


def apply_delivery(wh: Warehouse, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Merge a delivery into the bronze tables, then bring silver and gold up to date; returns order facts.

    ``delivery`` has rows for each table of ``DELIVERY_KEYS``.  A delivered key
    replaces all earlier rows of that key, so applying a delivery again, also
    after a stop halfway, ends in the same tables.
    """
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        merged = {t: merge_delivery(wh.table("bronze", t), delivery[t], key) for t, key in DELIVERY_KEYS.items()}
        written = {t: pool.submit(write_version, df, wh.location("bronze", t)) for t, df in merged.items()}
        for table, version in written.items():
            show_version(wh.spark, wh.name("bronze", table), version.result())
    load_silver(wh, on_violation="report")
    publish_gold(wh)
    return wh.table("gold", "fact_orders")


def record_changes(wh: Warehouse, delivery: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Apply a delivery and store which order facts it removed and added, in ``gold.fact_orders_changes``.

    The facts from before the delivery called ``name`` are kept in a table until another warehouse
    load makes them void (``forget_delivery``).  So running this again, after a stop halfway or after
    all was done, compares with the same facts and stores the same changes.
    """
    before = f"fact_orders_before_{name}"
    if not wh.spark.catalog.tableExists(wh.name("gold", before)):
        replace_table(wh.table("gold", "fact_orders"), wh.name("gold", before), wh.location("gold", before))
    after = apply_delivery(wh, delivery)
    changed = changes(wh.table("gold", before), after)
    replace_table(changed, wh.name("gold", "fact_orders_changes"), wh.location("gold", "fact_orders_changes"))
    return wh.table("gold", "fact_orders_changes")


def forget_delivery(wh: Warehouse, name: str) -> None:
    """After the warehouse was loaded anew: let ``record_changes`` take the facts before the delivery from there."""
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name('gold', f'fact_orders_before_{name}')}")


def store_sales_mart(wh: Warehouse, mart: DataFrame) -> DataFrame:
    """Replace the table ``gold.sales_mart``, partitioned by month of purchase; returns its stored rows."""
    month = F.date_format("purchase_date", "yyyy-MM").alias("purchase_month")
    version = write_version(mart.select("*", month), wh.location("gold", "sales_mart"), partition_by=["purchase_month"])
    name = wh.name("gold", "sales_mart")
    register_table(wh.spark, name, version.folder)
    wh.spark.sql(f"MSCK REPAIR TABLE {name}")
    return wh.spark.table(name).select(*mart.columns)


def refresh_warehouse(wh: Warehouse, sources: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Create layers, load bronze, refresh silver (report mode), publish gold; return order facts."""
    create_layers(wh)
    load_bronze(wh, sources)
    load_silver(wh, on_violation="report")
    publish_gold(wh)
    return wh.table("gold", "fact_orders")
