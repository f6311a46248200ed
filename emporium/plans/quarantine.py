"""Split raw order rows into valid rows and a quarantine of rows breaking silver rules.

A row is quarantined with the first rule it breaks, in this order:
``null_key`` (no order id), ``key_too_long`` (id over 50 characters, spaces at its end included),
``bad_status`` (status outside the allowed names; NULL passes) and
``bad_time`` (a time text that is set but not a valid time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.text import normalised
from emporium.functions.times import parse_time
from emporium.plans.validation import ORDER_STATUSES
from emporium.sources.raw import ORDER_TIMES
from emporium.sources.catalog import Warehouse, replace_table


def quarantine_reason(orders: DataFrame) -> F.Column:
    status = F.col("order_status")
    bad_time = None
    for t in ORDER_TIMES:
        term = F.col(t).isNotNull() & parse_time(t).isNull()
        bad_time = term if bad_time is None else (bad_time | term)
    return (
        F.when(F.col("order_id").isNull(), "null_key")
        .when(F.length("order_id") > 50, "key_too_long")
        .when(status.isNotNull() & ~normalised(status).isin(list(ORDER_STATUSES)), "bad_status")
        .when(bad_time, "bad_time")
    )


def tag_orders(orders: DataFrame) -> DataFrame:
    """Raw orders with ``reason``: NULL for valid rows, else the first rule broken."""
    return orders.withColumn("reason", quarantine_reason(orders))


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows, quarantined raw rows with ``reason``)."""
    tagged = tag_orders(orders)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return valid, bad


def write_split(wh: Warehouse, orders: DataFrame, valid_table: str = "orders_valid", quarantine_table: str = "orders_quarantine") -> DataFrame:
    """Write valid rows and quarantined rows to two bronze tables; returns the quarantine table."""
    valid, bad = split_orders(orders)
    replace_table(valid, wh.name("bronze", valid_table), wh.location("bronze", valid_table))
    replace_table(bad, wh.name("bronze", quarantine_table), wh.location("bronze", quarantine_table))
    return wh.table("bronze", quarantine_table)
