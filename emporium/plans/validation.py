"""Silver constraint rules and the validation summary run before a refresh.

Rules apply to the silver frames as the cleaning jobs define them, except the
type rules, which read the raw rows that feed each silver table so that a
value that would not fit is found before it is cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import digest
from emporium.operators import constraints as C
from emporium.plans import silver

# Allowed order statuses, compared lower-cased without trailing spaces.
ORDER_STATUSES = (
    "approved",
    "delivered",
    "created",
    "invoiced",
    "processing",
    "unavailable",
    "canceled",
    "shipped",
)

# Allowed payment types, compared the same way.
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")

SILVER_TABLES = ("customer", "orders", "products", "sellers", "order_items", "orders_payments")
RULES = ("primary_key", "unique", "foreign_key", "domain", "check", "type")

# Natural keys checked for NULLs and repeats.  The surrogate keys of
# order_items and orders_payments are numbered 1..n and cannot repeat, so they
# are not re-checked with a shuffle of the whole table.
NATURAL_KEYS = (
    ("customer", "customer_id"),
    ("orders", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)


@dataclass(frozen=True)
class RawFeeds:
    """The raw frames that feed silver."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    category_names: DataFrame
    sellers: DataFrame
    order_items: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, raw) -> RawFeeds:
        return cls(
            customers=raw.customers,
            orders=raw.orders,
            products=raw.products,
            category_names=raw.category_names,
            sellers=raw.sellers,
            order_items=raw.order_items,
            payments=raw.payments,
        )


@dataclass(frozen=True)
class SilverFrames:
    """The six silver frames.  ``order_lines`` is the unkeyed form of order_items."""

    customer: DataFrame
    orders: DataFrame
    products: DataFrame
    sellers: DataFrame
    order_lines: DataFrame
    orders_payments: DataFrame

    @classmethod
    def from_raw(cls, feeds: RawFeeds, keyed_payments: bool = True) -> SilverFrames:
        payments = (
            silver.clean_payments(feeds.payments)
            if keyed_payments
            else silver.typed_payments(feeds.payments)
        )
        return cls(
            customer=silver.clean_customers(feeds.customers),
            orders=silver.clean_orders(feeds.orders),
            products=silver.clean_products(feeds.products, feeds.category_names),
            sellers=silver.clean_sellers(feeds.sellers),
            order_lines=silver.consolidate_lines(feeds.order_items),
            orders_payments=payments,
        )


def primary_key_violations(s: SilverFrames) -> DataFrame:
    """Per silver table, key values that are NULL or held by several rows."""
    frames = {"customer": s.customer, "orders": s.orders, "products": s.products, "sellers": s.sellers}
    return _union([C.primary_key_violations(frames[table], key, table) for table, key in NATURAL_KEYS])


def unique_customer_violations(customer: DataFrame) -> DataFrame:
    """``customer_unique_id`` values that are NULL or shared by several customer rows."""
    return C.key_violations(customer, "customer_unique_id")


def references(s: SilverFrames) -> list[tuple[str, DataFrame, DataFrame, str]]:
    """The references between silver tables: child table, child and parent rows, and their shared key."""
    return [
        ("orders", s.orders, s.customer, "customer_id"),
        ("order_items", s.order_lines, s.orders, "order_id"),
        ("order_items", s.order_lines, s.sellers, "seller_id"),
        ("orders_payments", s.orders_payments, s.orders, "order_id"),
    ]


def foreign_key_violations(s: SilverFrames) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row in silver."""
    return _union(
        [C.foreign_key_violations(child, parent, key, key, f"{table}.{key}") for table, child, parent, key in references(s)]
    )


def orphan_line_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose non-NULL product has no silver product row.

    Silver drops uncategorised products but keeps their lines, so these facts
    have no product dimension row.  Not a silver rule: items do not reference
    products.  One row per line: order, product, seller and quantity.
    """
    keys = products.select(F.col("product_id").alias("__product"))
    orphans = lines.where(F.col("product_id").isNotNull()).join(
        keys, F.col("product_id") == F.col("__product"), "left_anti"
    )
    return orphans.select("order_id", "product_id", "seller_id", "quantity")


def domain_violations(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order statuses and payment types outside their allowed names; NULL passes."""
    return _union(
        [
            C.domain_violations(orders, "order_status", ORDER_STATUSES, "orders"),
            C.domain_violations(payments, "payment_type", PAYMENT_TYPES, "orders_payments"),
        ]
    )


def installment_violations(payments: DataFrame) -> DataFrame:
    """Payments whose instalment count is not above zero; NULL passes."""
    bad = C.check_violations(payments, F.col("payment_installments") > 0)
    return bad.select("order_id", "payment_type", "payment_installments", "payment_value")


# Declared silver column types: (silver column, declared type, raw column that feeds it).
SILVER_TYPES = {
    "customer": [
        ("customer_id", "varchar(50)", "customer_id"),
        ("customer_unique_id", "varchar(50)", "customer_unique_id"),
        ("customer_zip_code_prefix", "varchar(255)", "customer_zip_code_prefix"),
        ("customer_city", "varchar(100)", "customer_city"),
        ("customer_state", "char(2)", "customer_state"),
    ],
    "orders": [
        ("order_id", "varchar(50)", "order_id"),
        ("customer_id", "varchar(50)", "customer_id"),
        ("order_status", "varchar(50)", "order_status"),
        ("order_purchase_timestamp", "datetime", "order_purchase_timestamp"),
        ("order_approved_at", "datetime", "order_approved_at"),
        ("order_delivered_carrier_date", "datetime", "order_delivered_carrier_date"),
        ("order_delivered_customer_date", "datetime", "order_delivered_customer_date"),
        ("order_estimated_delivery_date", "datetime", "order_estimated_delivery_date"),
    ],
    "products": [
        ("product_id", "varchar(50)", "product_id"),
        ("product_category_name", "varchar(255)", "english_name"),
        ("product_photos_qty", "int", "product_photos_qty"),
        ("product_weight_g", "decimal(10,2)", "product_weight_g"),
        ("product_length_cm", "decimal(10,2)", "product_length_cm"),
        ("product_height_cm", "decimal(10,2)", "product_height_cm"),
        ("product_width_cm", "decimal(10,2)", "product_width_cm"),
    ],
    "sellers": [
        ("seller_id", "varchar(50)", "seller_id"),
        ("seller_zip_code_prefix", "varchar(255)", "seller_zip_code_prefix"),
        ("seller_city", "varchar(100)", "seller_city"),
        ("seller_state", "char(2)", "seller_state"),
    ],
    "order_items": [
        ("order_id", "varchar(50)", "order_id"),
        ("product_id", "varchar(50)", "product_id"),
        ("seller_id", "varchar(50)", "seller_id"),
        ("shipping_limit_date", "datetime", "shipping_limit_date"),
        ("price", "decimal(10,2)", "price"),
        ("freight_value", "decimal(10,2)", "freight_value"),
    ],
    "orders_payments": [
        ("order_id", "varchar(50)", "order_id"),
        ("payment_type", "varchar(255)", "payment_type"),
        ("payment_installments", "int", "payment_installments"),
        ("payment_value", "decimal(10,2)", "payment_value"),
    ],
}


def _typed_sources(feeds: RawFeeds) -> dict[str, DataFrame]:
    """The raw rows behind each silver table.

    Products come after the category lookup, since silver stores the English name.
    """
    return {
        "customer": feeds.customers,
        "orders": feeds.orders,
        "products": silver.translate_categories(feeds.products, feeds.category_names),
        "sellers": feeds.sellers,
        "order_items": feeds.order_items,
        "orders_payments": feeds.payments,
    }


def type_violations(feeds: RawFeeds) -> DataFrame:
    """Counts of raw values that would not fit their declared silver column types.

    Each raw table is scanned once; every column rule of the table is a
    ``count_if`` in the same aggregation.
    """
    sources = _typed_sources(feeds)
    return _union([C.type_violations(sources[t], SILVER_TYPES[t], t) for t in SILVER_TABLES])


def key_rule_counts(feeds: RawFeeds, s: SilverFrames) -> DataFrame:
    """Violations of the primary key, unique and foreign key rules, with one grouping for all keys.

    Digests stand for the ids.  Order lines come from the raw items, as ``s.order_lines`` does.
    """
    of = lambda df, *keys: df.select(*[digest(key).alias(key) for key in keys])
    frames = {
        "customer": of(s.customer, "customer_id", "customer_unique_id"),
        "orders": of(s.orders, "order_id", "customer_id"),
        "products": of(s.products, "product_id"),
        "sellers": of(s.sellers, "seller_id"),
        "order_items": silver.line_references(feeds.order_items),
        "orders_payments": of(s.orders_payments, "order_id"),
    }
    # Key -> rule of the table that it is the key of, that table, and those that refer to it.
    rules = {
        "customer_id": ("primary_key", "customer", "orders"),
        "order_id": ("primary_key", "orders", "order_items", "orders_payments"),
        "seller_id": ("primary_key", "sellers", "order_items"),
        "product_id": ("primary_key", "products"),
        "customer_unique_id": ("unique", "customer"),
    }
    first, *others = frames.values()
    counts = C.count_key_failures(first, {key: [list(frames).index(t) for t in tables] for key, (_, *tables) in rules.items()}, others)
    names = [
        F.struct(F.lit(key).alias("key"), F.lit(i).alias("i"), F.lit(t).alias("table_name"), F.lit(rule if i == 0 else "foreign_key").alias("rule"))
        for key, (rule, *tables) in rules.items()
        for i, t in enumerate(tables)
    ]
    named = counts.select("violations", F.col("key").alias("of"), F.inline(F.array(*names))).where(F.col("of") == F.col("key"))
    return named.groupBy("table_name", "rule").agg(F.sum(F.col("violations")[F.col("i")]).alias("violations"))


def row_rule_counts(feeds: RawFeeds) -> DataFrame:
    """Violations of the domain, check and type rules, with one scan of each raw table.

    Domain and check rules hold for raw rows as they do for silver ones: the
    orders that silver drops have no status or an allowed one, and no payment
    is dropped.
    """
    rules = {
        "orders": [("domain", C.outside_domain("order_status", ORDER_STATUSES))],
        "orders_payments": [
            ("domain", C.outside_domain("payment_type", PAYMENT_TYPES)),
            ("check", F.col("payment_installments").try_cast("int") <= 0),
        ],
    }
    parts = []
    for table, rows in _typed_sources(feeds).items():
        types = [("type", C.does_not_fit(source, declared)) for _, declared, source in SILVER_TYPES[table]]
        parts.append(C.count_rule_failures(rows, [(table, rule, fails) for rule, fails in rules.get(table, []) + types]))
    failures = _union(parts).withColumnRenamed("column_name", "rule")
    return failures.groupBy("table_name", "rule").agg(F.sum("row_count").cast("long").alias("violations"))


def validation_summary(feeds: RawFeeds, s: SilverFrames | None = None) -> DataFrame:
    """Violations per silver table and rule; all 36 combinations appear, 0 where none."""
    s = s or SilverFrames.from_raw(feeds, keyed_payments=False)
    spark: SparkSession = s.customer.sparkSession
    counts = key_rule_counts(feeds, s).unionByName(row_rule_counts(feeds))
    grid = spark.createDataFrame(
        [(t, r) for t in SILVER_TABLES for r in RULES], "table_name string, rule string"
    )
    return grid.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
