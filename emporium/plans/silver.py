"""Bronze to silver: typed, standardised tables.

Every function maps raw (bronze) frames to one silver frame.  They are narrow
projections and filters, except the order-line consolidation, which is one
aggregation with map-side combining, and the surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.functions.money import to_money, to_total
from emporium.functions.text import digest, is_status, title_case
from emporium.functions.times import calendar_days, one_hour_after, to_time
from emporium.operators.keys import surrogate_keys
from emporium.operators.lookup import bounded_broadcast


def _time(df: DataFrame, name: str):
    return to_time(df.schema[name].dataType, F.col(name))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Every raw customer row, postal prefix as text, city in title case, state right-trimmed."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("string").alias("customer_zip_code_prefix"),
        title_case("customer_city").alias("customer_city"),
        F.rtrim("customer_state").alias("customer_state"),
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Every raw seller row, postal prefix as text, city in title case, state unchanged."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("string").alias("seller_zip_code_prefix"),
        title_case("seller_city").alias("seller_city"),
        "seller_state",
    )


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with the five time columns parsed strictly (invalid text is NULL)."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[
            _time(orders, c).alias(c)
            for c in (
                "order_purchase_timestamp",
                "order_approved_at",
                "order_delivered_carrier_date",
                "order_delivered_customer_date",
                "order_estimated_delivery_date",
            )
        ],
    )


def clean_orders(orders: DataFrame, with_day_count: bool = True) -> DataFrame:
    """Silver orders.

    * Abandoned orders go: no approval and status ``created`` or NULL.
    * A delivered order without approval is approved at purchase.
    * Carrier hand-off: before purchase becomes purchase + 1 hour; missing
      becomes the receipt time, or the estimate when that is missing too.
    * A delivered order without receipt time is received at its estimate.
    * ``days_from_purchase_to_delivery`` counts calendar days from purchase to
      the estimate.

    All rules read the raw values; statuses compare ignoring case and trailing
    spaces and are stored unchanged.
    """
    p = parsed_orders(orders)
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    received = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    status = F.col("order_status")
    delivered = is_status(status, "delivered")
    abandoned = approved.isNull() & (status.isNull() | is_status(status, "created"))
    cols = [
        "order_id",
        "customer_id",
        "order_status",
        purchase.alias("order_purchase_timestamp"),
        F.when(approved.isNull() & delivered, purchase).otherwise(approved).alias("order_approved_at"),
        F.when(carrier < purchase, one_hour_after(purchase))
        .otherwise(F.coalesce(carrier, received, estimate))
        .alias("order_delivered_carrier_date"),
        F.when(received.isNull() & delivered, estimate).otherwise(received).alias("order_delivered_customer_date"),
        estimate.alias("order_estimated_delivery_date"),
    ]
    if with_day_count:
        cols.append(calendar_days(estimate, purchase).alias("days_from_purchase_to_delivery"))
    return p.where(~F.coalesce(abandoned, F.lit(False))).select(*cols)


def translate_categories(
    products: DataFrame, lookup: DataFrame, overrides: dict[str, str] | None = None
) -> DataFrame:
    """Products with ``english_name``: the lookup's English name, NULL when none matches.

    Source names compare exactly.  ``overrides`` maps source names to English
    names that take precedence over the lookup (for categories the lookup
    lacks).  The lookup is a small fixed list, so it is broadcast after
    its size is checked.
    """
    names = lookup.select(
        F.col("product_category_name").alias("__source_name"),
        F.col("product_category_name_english").alias("english_name"),
    )
    joined = products.join(
        bounded_broadcast(names), F.col("product_category_name") == F.col("__source_name"), "left"
    ).drop("__source_name")
    if overrides:
        mapping = F.create_map(*[F.lit(x) for kv in sorted(overrides.items()) for x in kv])
        joined = joined.withColumn(
            "english_name", F.coalesce(mapping[F.col("product_category_name")], F.col("english_name"))
        )
    return joined


# Measures stored as DECIMAL(10,2) in silver products.
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def clean_products(
    products: DataFrame, lookup: DataFrame, overrides: dict[str, str] | None = None
) -> DataFrame:
    """Silver products: categorised rows only, English category, typed measures."""
    categorised = products.where(F.col("product_category_name").isNotNull())
    t = translate_categories(categorised, lookup, overrides)
    return t.select(
        "product_id",
        F.col("english_name").alias("product_category_name"),
        F.col("product_photos_qty").try_cast(T.IntegerType()).alias("product_photos_qty"),
        *[to_money(c).alias(c) for c in PRODUCT_MEASURES],
    )


LINE_KEYS = ("order_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")


def consolidate_lines(items: DataFrame, in_order: bool = False) -> DataFrame:
    """One line per order, product, seller, shipping limit, raw price and raw freight.

    ``quantity`` counts the unit rows of the line (exact repeats included),
    ``total_price`` is the rounded price times the quantity and
    ``total_freight_value`` the sum of the rounded freight.  This is the
    aggregation shared by the silver table and every analytic over lines.

    With ``in_order`` each partition has a range of the lines, so that sorting them
    by ``_LINE_ORDER`` needs no second shuffle.
    """
    units = items.select(
        "order_id",
        "product_id",
        "seller_id",
        to_time(items.schema["shipping_limit_date"].dataType, "shipping_limit_date").alias(
            "shipping_limit_date"
        ),
        "price",
        "freight_value",
    )
    if in_order:
        units = units.repartitionByRange(*LINE_KEYS[:4])
    lines = units.groupBy(*LINE_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("quantity"),
        F.sum(to_money("freight_value")).alias("__freight_sum"),
    )
    price = to_money("price")
    return lines.select(
        "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        price.alias("price"),
        to_money("freight_value").alias("freight_value"),
        to_total("__freight_sum").alias("total_freight_value"),
        "quantity",
        to_total(price * F.col("quantity")).alias("total_price"),
    )


def line_references(items: DataFrame) -> DataFrame:
    """``order_id`` and ``seller_id`` of every line of ``consolidate_lines``, as digests.

    For counting lines by what they refer to: ids are most of a line, and digests are half as long.
    """
    ids = {name: digest(name) for name in ("order_id", "product_id", "seller_id")}
    when = to_time(items.schema["shipping_limit_date"].dataType, "shipping_limit_date")
    lines = items.withColumns(ids | {"shipping_limit_date": when}).select(*LINE_KEYS).distinct()
    return lines.select("order_id", "seller_id")


def unit_lines(items: DataFrame) -> DataFrame:
    """Each raw unit row as a line of quantity 1, with the columns of ``consolidate_lines``.

    Consolidation only groups unit rows, so any report that sums quantity,
    goods value or freight, or counts distinct orders, products or sellers,
    is the same over these rows as over consolidated lines, and skips the
    consolidation shuffle.  Reports that count lines need the real thing.
    """
    price = to_money("price")
    freight = to_money("freight_value")
    return items.select(
        "order_id",
        F.lit(None).cast("int").alias("order_item_id"),
        "product_id",
        "seller_id",
        to_time(items.schema["shipping_limit_date"].dataType, "shipping_limit_date").alias(
            "shipping_limit_date"
        ),
        price.alias("price"),
        freight.alias("freight_value"),
        to_total(freight).alias("total_freight_value"),
        F.lit(1).alias("quantity"),
        to_total(price).alias("total_price"),
    )


# Columns whose order numbers the silver lines.
_LINE_ORDER = (
    "order_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    "total_freight_value",
    "quantity",
    "total_price",
)


def consolidate_order_items(items: DataFrame) -> DataFrame:
    """Silver order lines with the surrogate key ``order_item_pk`` numbered 1..n."""
    lines = consolidate_lines(items, in_order=True)
    return surrogate_keys(lines, "order_item_pk", order_by=_LINE_ORDER)


def typed_payments(payments: DataFrame) -> DataFrame:
    """Every raw payment row with silver types, before keys are numbered."""
    return payments.select(
        "order_id",
        F.lit(None).cast("int").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").try_cast(T.IntegerType()).alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


def clean_payments(payments: DataFrame) -> DataFrame:
    """Every raw payment row typed, with the surrogate key ``payment_id`` numbered 1..n.

    The source sequence number is not carried, so ``payment_sequential`` is
    NULL; identical payments are all kept and get different keys.
    """
    return surrogate_keys(
        typed_payments(payments), "payment_id", order_by=("order_id", "payment_type", "payment_installments", "payment_value")
    )
