"""What sellers compete with, how many orders they have open, and where they are near."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.text import is_status
from emporium.operators.nearest import nearest
from emporium.operators.running import Slices


def competitor_price_as_of(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order line with the last earlier price of the same product at another seller.

    Of the offers at one instant the lowest price counts, then the smaller seller id.  Each product's
    instants are put in order once, and every instant learns of the offers before it: the latest
    ones, and for when these are all of the line's own seller, the latest of anybody else.  A
    product that sells all the time is spread over tasks by time.
    """
    sold = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("sold_at"))
    sold_lines = lines.select("order_item_pk", "order_id", "product_id", "seller_id", "price").join(sold, "order_id", "left")
    known = sold_lines.where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull() & F.col("sold_at").isNotNull())

    # The two best offers of different sellers at each instant; without a valid price there may be none.
    per_seller = known.groupBy("product_id", "sold_at", "seller_id").agg(F.min(F.when(F.col("price") > 0, F.col("price"))).alias("price"))
    ranked = Window.partitionBy("product_id", "sold_at").orderBy(F.col("price").asc_nulls_last(), "seller_id")
    offer = F.when(F.col("price").isNotNull(), F.struct("price", "seller_id", "sold_at"))
    nth = lambda n: F.min(F.when(F.col("rank") == n, offer))
    instants = (
        per_seller.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= 2)
        .groupBy("product_id", "sold_at")
        .agg(nth(1).alias("best"), nth(2).alias("second"))
        .select("product_id", "sold_at", F.when(F.col("best").isNotNull(), F.struct("best", "second")).alias("offers"))
    )

    seller = lambda offers: offers["best"]["seller_id"]
    slices = Slices.of(instants, ["product_id"], ["sold_at"]).last("before", F.col("offers"), inclusive=False)
    # Where one seller alone has offers after others had some, those others' last offer is remembered.
    alone = F.col("offers").isNotNull() & F.col("offers")["second"].isNull()
    other = F.when(seller(F.col("before")) != seller(F.col("offers")), F.col("before")["best"]).otherwise(F.col("before")["second"])
    slices = slices.last("others", F.when(alone, other), inclusive=False)
    history = slices.result().where(F.col("before").isNotNull()).select("product_id", "sold_at", "before", "others")

    latest = F.col("before")
    found = F.when(seller(latest) != F.col("seller_id"), latest["best"]).otherwise(F.coalesce(latest["second"], F.col("others")))
    return (
        sold_lines.join(history, ["product_id", "sold_at"], "left")
        .withColumn("found", F.when(F.col("seller_id").isNotNull(), found))
        .select(
            "order_item_pk",
            "order_id",
            "product_id",
            "seller_id",
            "price",
            "sold_at",
            F.col("found.seller_id").alias("competitor_seller_id"),
            F.col("found.price").alias("competitor_price"),
            F.col("found.sold_at").alias("competitor_sold_at"),
        )
    )


def open_orders_peak(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller, the most orders open at one instant, the first such instant, and the orders still open.

    An order is open from purchase until receipt.  Openings and closings are added up per seller and
    instant first, then summed in order of time, where a large seller is spread over tasks.
    """
    ended = is_status("order_status", "canceled") | is_status("order_status", "unavailable")
    spans = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("opened"),
            F.min("order_delivered_customer_date").alias("closed"),
            F.bool_or(F.coalesce(ended, F.lit(False))).alias("ended"),
        )
        .where(~F.col("ended") & F.col("opened").isNotNull() & (F.col("closed").isNull() | (F.col("closed") > F.col("opened"))))
    )
    served = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct().join(spans, "order_id")
    change = F.inline(F.array(F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")), F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change"))))
    changes = served.select("seller_id", change).groupBy("seller_id", "at").agg(F.sum("change").alias("change"))
    # Orders that stay open have a closing without a time; it comes before all others and is counted apart.
    moving = changes.where(F.col("at").isNotNull())
    counted = Slices.of(moving, ["seller_id"], ["at"]).sums("open", F.col("change")).result()
    peaks = counted.groupBy("seller_id").agg(F.max("open").alias("peak_orders"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_since"))
    still = changes.where(F.col("at").isNull()).select("seller_id", (-F.col("change")).alias("still_open"))
    return peaks.join(still, "seller_id", "left").select("seller_id", "peak_orders", "peak_since", F.coalesce("still_open", F.lit(0).cast("long")).alias("still_open"))


def nearest_sellers(customers: DataFrame, sellers: DataFrame, places: DataFrame, k: int = 3) -> DataFrame:
    """For each customer prefix, the ``k`` nearest prefixes with sellers, and how many sellers these have.

    ``places`` has a mean ``lat`` and ``lng`` for each ``zip_code_prefix``; prefixes without one are left out.
    """
    placed = lambda prefixes, name: prefixes.join(places, F.col(name) == F.col("zip_code_prefix")).select(F.col(name).alias("name"), "lat", "lng")
    staffed = (
        sellers.where(F.col("seller_zip_code_prefix").isNotNull())
        .groupBy(F.col("seller_zip_code_prefix").alias("seller_prefix"))
        .agg(F.countDistinct("seller_id").alias("sellers"))
    )
    wanted = customers.where(F.col("customer_zip_code_prefix").isNotNull()).select("customer_zip_code_prefix").distinct()
    near = nearest(placed(wanted, "customer_zip_code_prefix"), placed(staffed, "seller_prefix"), k)
    return near.join(staffed, F.col("other") == F.col("seller_prefix")).select(
        F.col("place").alias("customer_prefix"), "nearness", "seller_prefix", "distance_km", "sellers"
    )
