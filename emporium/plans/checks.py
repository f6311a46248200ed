"""Data-quality checks over the raw feeds.

These read raw (bronze) frames and change nothing.  Order times are parsed
strictly first, so invalid text counts as NULL and a row whose test is NULL is
not returned.  Checks that return whole rows return them exactly as raw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import is_status
from emporium.functions.times import calendar_days, one_hour_after, to_time
from emporium.operators import checks as ops
from emporium.operators import profile
from emporium.operators.lookup import BROADCAST_ROW_LIMIT, bounded_broadcast
from emporium.plans.silver import clean_orders, parsed_orders

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
RECEIVED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def _parsed(orders: DataFrame, name: str):
    return to_time(orders.schema[name].dataType, F.col(name))


# ---- orders -----------------------------------------------------------------


def approved_before_purchase(orders: DataFrame) -> DataFrame:
    """Orders whose parsed approval precedes the parsed purchase: id and both times."""
    p = parsed_orders(orders)
    return p.where(F.col(APPROVED) < F.col(PURCHASE)).select("order_id", PURCHASE, APPROVED)


def delivered_before_purchase(orders: DataFrame) -> DataFrame:
    """Receipt strictly before purchase, same-day inversions included."""
    p = parsed_orders(orders)
    return p.where(F.col(RECEIVED) < F.col(PURCHASE)).select(
        "order_id", PURCHASE, APPROVED, CARRIER, RECEIVED
    )


def negative_delivery_days(orders: DataFrame) -> DataFrame:
    """Receipt on an earlier calendar day than purchase, with ``days_delivery``."""
    p = parsed_orders(orders).withColumn("days_delivery", calendar_days(RECEIVED, PURCHASE))
    return p.where(F.col("days_delivery") < 0).select(
        "order_id", PURCHASE, APPROVED, CARRIER, RECEIVED, "days_delivery"
    )


def carrier_before_purchase(orders: DataFrame) -> DataFrame:
    """Carrier hand-off before purchase, with a proposed repair: purchase + 1 hour."""
    p = parsed_orders(orders)
    return p.where(F.col(CARRIER) < F.col(PURCHASE)).select(
        "order_id",
        PURCHASE,
        APPROVED,
        CARRIER,
        RECEIVED,
        ESTIMATE,
        one_hour_after(PURCHASE).alias("order_delivered_carrier_date_altered"),
    )


def carrier_shift_preview(orders: DataFrame) -> DataFrame:
    """Every order with its carrier time moved one hour later where it precedes purchase."""
    p = parsed_orders(orders)
    carrier = F.col(CARRIER)
    return p.select(
        "order_id",
        PURCHASE,
        APPROVED,
        CARRIER,
        F.when(carrier < F.col(PURCHASE), one_hour_after(carrier))
        .otherwise(carrier)
        .alias("order_delivered_carrier_date_altered"),
    )


def unapproved_not_canceled(orders: DataFrame) -> DataFrame:
    """Raw orders without a valid approval whose status is set and is not canceled."""
    status = F.col("order_status")
    return orders.where(
        _parsed(orders, APPROVED).isNull() & status.isNotNull() & ~is_status(status, "canceled")
    )


def unapproved_created(orders: DataFrame) -> DataFrame:
    """Abandoned orders: no approval and status ``created``."""
    return orders.where(_parsed(orders, APPROVED).isNull() & is_status("order_status", "created"))


def invoiced_not_shipped(orders: DataFrame) -> DataFrame:
    """Approved, invoiced raw orders without a valid carrier time."""
    return orders.where(
        _parsed(orders, CARRIER).isNull()
        & _parsed(orders, APPROVED).isNotNull()
        & is_status("order_status", "invoiced")
    )


def received_without_carrier(orders: DataFrame) -> DataFrame:
    """Raw orders with a valid receipt time but no valid carrier time."""
    return orders.where(_parsed(orders, CARRIER).isNull() & _parsed(orders, RECEIVED).isNotNull())


def delivered_without_date(orders: DataFrame) -> DataFrame:
    """Raw orders marked delivered that have no valid receipt time."""
    return orders.where(_parsed(orders, RECEIVED).isNull() & is_status("order_status", "delivered"))


def undelivered_after_cleaning(orders: DataFrame) -> DataFrame:
    """Dry run of the order cleaning: cleaned rows still lacking a receipt time."""
    return clean_orders(orders, with_day_count=False).where(F.col(RECEIVED).isNull())


def orders_missing_required(orders: DataFrame) -> DataFrame:
    """Raw order rows lacking an id, purchase time or estimate, once per missing column."""
    return ops.missing_required(orders, ["order_id", PURCHASE, ESTIMATE])


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on more than one raw order row, with the row count; NULL ids form one group."""
    return ops.duplicate_keys(orders, ["order_id"])


# ---- order items -------------------------------------------------------------


def invalid_price(items: DataFrame) -> DataFrame:
    """Raw item rows whose price is missing, zero or negative."""
    price = F.col("price")
    return items.where(price.isNull() | (price <= 0))


def invalid_freight(items: DataFrame) -> DataFrame:
    """Freight missing, or price (not freight) zero or negative."""
    return items.where(F.col("freight_value").isNull() | (F.col("price") <= 0))


def future_shipping_limits(items: DataFrame, as_of=None) -> DataFrame:
    """Raw item rows whose parsed shipping limit is at or after ``as_of`` (default: now)."""
    return ops.future_dates(items, _parsed(items, "shipping_limit_date"), as_of)


def shipping_limit_range(items: DataFrame) -> DataFrame:
    """Earliest and latest valid shipping limit over all raw item rows."""
    return profile.value_range(items, _parsed(items, "shipping_limit_date"))


def items_missing_required(items: DataFrame) -> DataFrame:
    """Raw item rows lacking an order, product, seller or shipping limit, once per missing column."""
    return ops.missing_required(items, ["order_id", "product_id", "seller_id", "shipping_limit_date"])


def multi_item_orders(items: DataFrame) -> DataFrame:
    """Order ids with more than one raw item row, with the row count."""
    return ops.duplicate_keys(items, ["order_id"])


# ---- products ----------------------------------------------------------------

# Measures tested for non-positive values; product_length_cm is not among them.
TESTED_MEASURES = ("product_photos_qty", "product_weight_g", "product_height_cm", "product_width_cm")


def nonpositive_measures(products: DataFrame) -> DataFrame:
    """Raw products with photo count, weight, height or width of zero or less."""
    return ops.nonpositive_measures(products, TESTED_MEASURES)


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Product ids on more than one raw product row, with the row count."""
    return ops.duplicate_keys(products, ["product_id"])


def products_without_category(products: DataFrame) -> DataFrame:
    """Raw products without a category."""
    return ops.null_rows(products, "product_category_name")


def category_fill_counts(products: DataFrame) -> DataFrame:
    """All raw product rows, and the rows that carry a category."""
    return profile.row_counts(products, "product_category_name").withColumnRenamed("rows_with_value", "rows_with_category")


def _names(lookup: DataFrame) -> DataFrame:
    return bounded_broadcast(
        lookup.select(
            F.col("product_category_name").alias("__source_name"),
            F.col("product_category_name_english").alias("__english"),
        )
    )


def translated_products(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct product id and English category over exact category matches."""
    pairs = products.join(_names(lookup), F.col("product_category_name") == F.col("__source_name"))
    return pairs.select("product_id", F.col("__english").alias("product_category_name")).distinct()


def translation_coverage(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Number of (product row, lookup row) pairs with equal source names."""
    pairs = products.join(_names(lookup), F.col("product_category_name") == F.col("__source_name"))
    return pairs.agg(F.count(F.lit(1)).alias("total_products"))


def categories_not_in_english(
    products: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Product rows whose source category is not among the English names.

    SQL ``NOT IN`` semantics: a NULL category never qualifies, and one NULL
    English name empties the result.  For a lookup of at most
    ``max_broadcast_rows`` rows Spark plans it as a null-aware anti join, which
    always broadcasts the lookup.  A larger list is handled without a
    broadcast: no rows if it holds a NULL name, otherwise a shuffle anti join
    on equal names.
    """
    spark = products.sparkSession
    names = lookup.select(F.col("product_category_name_english").alias("__english"))
    if names.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return spark.sql(
            "SELECT * FROM {p} WHERE product_category_name NOT IN "
            "(SELECT product_category_name_english FROM {l})",
            p=products,
            l=lookup,
        )
    if names.where(F.col("__english").isNull()).limit(1).count() > 0:
        return products.limit(0)
    category = F.col("product_category_name")
    return products.where(category.isNotNull()).join(names, category == F.col("__english"), "left_anti")


def untranslated_products(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Product rows with a category that no lookup row translates: category and a NULL ``english_name``.

    One row per product row: an anti join against the lookup rows that carry
    an English name, so a lookup row whose English name is NULL does not
    count as a translation.
    """
    translating = _names(lookup.where(F.col("product_category_name_english").isNotNull()))
    untranslated = products.where(F.col("product_category_name").isNotNull()).join(
        translating, F.col("product_category_name") == F.col("__source_name"), "left_anti"
    )
    return untranslated.select("product_category_name", F.lit(None).cast("string").alias("english_name"))


def untranslated_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct non-NULL categories that no lookup row translates."""
    return untranslated_products(products, lookup).select("product_category_name").distinct()
