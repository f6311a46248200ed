"""The nine raw marketplace feeds and their declared schemas.

The feeds are read with explicit schemas so that a stray file cannot change
column types.  Text stays text: time columns are parsed by the cleaning jobs,
never by the reader, because the raw layer must keep invalid values visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", S),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", S),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "raw_order_items": _schema(
        ("order_id", S),
        ("order_item_id", L),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", S),
        ("price", D),
        ("freight_value", D),
    ),
    "raw_payments": _schema(
        ("order_id", S),
        ("payment_sequential", L),
        ("payment_type", S),
        ("payment_installments", L),
        ("payment_value", D),
    ),
    "raw_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", L),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", T.TimestampNTZType()),
        ("review_answer_timestamp", T.TimestampNTZType()),
    ),
    "raw_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        *((t, S) for t in ORDER_TIMES),
    ),
    "raw_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_length", D),
        ("product_description_length", D),
        ("product_photos_qty", D),
        ("product_weight_g", D),
        ("product_length_cm", D),
        ("product_height_cm", D),
        ("product_width_cm", D),
    ),
    "raw_sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", S),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "raw_category_names": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Feeds of the next delivery, in the form of the raw feeds.
NEXT_TABLES = ("next_customers", "next_orders", "next_order_items", "next_payments")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed, or its next delivery, stored as ``<source_dir>/<name>.parquet``.

    Columns are selected and cast to the declared schema, so extra columns in
    the files are ignored and a narrower physical type (an int32 count) is
    widened the same way on every run.
    """
    schema = RAW_SCHEMAS[name.replace("next_", "raw_") if name in NEXT_TABLES else name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        c = df[f.name]
        if present[f.name] != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class RawTables:
    """Lazy access to the raw feeds of one source folder."""

    spark: SparkSession
    source_dir: str

    def __getattr__(self, item: str) -> DataFrame:
        name = f"raw_{item}"
        if name not in RAW_SCHEMAS:
            raise AttributeError(item)
        return read_raw(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)
