"""Reports on reliability, payments, customers, baskets and distances over the silver frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.money import TOTAL
from emporium.functions.places import great_circle_km
from emporium.functions.text import is_status
from emporium.operators.ranks import rows_below
from emporium.operators.running import Slices
from emporium.plans.analytics import order_persons
from emporium.session import checkpoint_dir

def _money_sum(column: Column | str) -> Column:
    """Sum of amounts, NULLs skipped, 0 when nothing is summed."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


def payment_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Known orders whose payments differ from their goods value plus freight.

    Orders, lines and payments are stacked and summed by order id in one
    aggregation, which costs one shuffle instead of two joins.
    """
    nothing = F.lit(None).cast(TOTAL)
    row = lambda known, value, freight, paid: [
        "order_id", F.lit(known).alias("known"), value.alias("value"), freight.alias("freight"), paid.alias("paid")
    ]
    stacked = [
        orders.select(*row(True, nothing, nothing, nothing)),
        lines.select(*row(False, F.col("total_price"), F.col("total_freight_value"), nothing)),
        payments.select(*row(False, nothing, nothing, F.col("payment_value").cast(TOTAL))),
    ]
    per_order = (
        reduce(DataFrame.unionByName, stacked)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or("known").alias("known"),
            (_money_sum("value") + _money_sum("freight")).cast(TOTAL).alias("order_value"),
            _money_sum("paid").alias("paid_value"),
        )
    )
    return per_order.where(F.col("known") & (F.col("order_value") != F.col("paid_value"))).select(
        "order_id", "order_value", "paid_value", (F.col("paid_value") - F.col("order_value")).cast(TOTAL).alias("difference")
    )


def seller_late_delivery_share(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller, delivered orders, those received after the estimated day, and a rank by their share."""
    received, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    delivered = (
        orders.where(F.col("order_id").isNotNull() & is_status("order_status", "delivered") & received.isNotNull() & estimate.isNotNull())
        .groupBy("order_id")
        .agg(F.bool_or(F.to_date(received) > F.to_date(estimate)).alias("late"))
    )
    served = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    shares = (
        served.join(delivered, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )
    ranked = rows_below(shares, "late_share", "better")
    return ranked.select(
        "seller_id", "delivered_orders", "late_orders", "late_share", (F.col("better") + 1).alias("reliability_rank")
    )


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each person bought."""
    bought = order_persons(orders, customers).groupBy("customer_unique_id", "order_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase")
    )
    spent = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("total_price").alias("spend"))
    persons = (
        bought.join(spent, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.max("last_purchase").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), _money_sum("spend").alias("spend"))
        .where(F.col("last_purchase").isNotNull())
    )
    checkpoint_dir(orders.sparkSession)
    persons = persons.checkpoint()  # read by the count and by each score
    count = persons.select(F.count(F.lit(1))).scalar()
    for value, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("spend", "spend_score")):
        persons = rows_below(persons, value, "worse")
        persons = persons.withColumn(score, (1 + F.floor(5 * F.col("worse") / count)).cast("int")).drop("worse")
    return persons


def frequently_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than by chance (lift)."""
    baskets = items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    total = baskets.select(F.countDistinct("order_id")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    together = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        together = together.join(per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def shipment_distances(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, places: DataFrame
) -> DataFrame:
    """Great-circle distance and freight of every shipment: an order and a seller that serves it.

    ``places`` has a mean ``lat`` and ``lng`` for each ``zip_code_prefix``.  The
    distance is NULL if either place is unknown.
    """
    first_prefix = lambda rows, key, column, name: rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(column).alias(name))
    to_customer = first_prefix(
        orders.select("order_id", "customer_id").distinct().join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id"),
        "order_id",
        "customer_zip_code_prefix",
        "customer_prefix",
    )
    # Written first, so that adaptive execution can split the shipments of a large seller or place.
    checkpoint_dir(lines.sparkSession)
    from_seller = first_prefix(sellers, "seller_id", "seller_zip_code_prefix", "seller_prefix").checkpoint()
    places = places.checkpoint()
    shipments = (
        lines.where(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(_money_sum("total_freight_value").alias("freight"))
        .join(to_customer, "order_id", "left")
        .join(from_seller, "seller_id", "left")
    )
    for side in ("customer", "seller"):
        place = places.where(F.col("zip_code_prefix").isNotNull()).select(
            F.col("zip_code_prefix").alias(f"{side}_prefix"),
            F.radians("lat").alias(f"{side}_lat"),
            F.radians("lng").alias(f"{side}_lng"),
        )
        shipments = shipments.join(place, f"{side}_prefix", "left")
    distance = great_circle_km(*[F.col(c) for c in ("customer_lat", "customer_lng", "seller_lat", "seller_lng")])
    known = F.col("customer_lat").isNotNull() & F.col("seller_lat").isNotNull()
    return shipments.select("order_id", "seller_id", F.when(known, distance).alias("distance_km"), "freight")


def sales_mart(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every order line with the attributes of its order, customer, product and seller.

    If several rows have a key, each attribute takes its smallest value.  The
    attributes are checkpointed: a join with plain rows lets adaptive execution
    split the lines of a hot product or seller, one with an aggregate does not.
    """
    state = lambda column: F.upper(F.rtrim(column))
    checkpoint_dir(lines.sparkSession)

    def attributes(rows: DataFrame, key: str, **columns: Column) -> DataFrame:
        smallest = [F.min(value).alias(name) for name, value in columns.items()]
        return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*smallest).checkpoint()

    of_order = attributes(orders, "order_id", purchase_date=F.to_date("order_purchase_timestamp"), customer_id=F.col("customer_id"))
    of_customer = attributes(
        customers, "customer_id", customer_unique_id=F.col("customer_unique_id"), customer_state=state("customer_state")
    )
    of_product = attributes(products, "product_id", category_name=F.col("product_category_name"))
    of_seller = attributes(sellers, "seller_id", seller_state=state("seller_state"))
    joined = (
        lines.join(of_order.join(of_customer, "customer_id", "left"), "order_id", "left")
        .join(of_product, "product_id", "left")
        .join(of_seller, "seller_id", "left")
    )
    return joined.select(
        "order_id",
        "product_id",
        "seller_id",
        "purchase_date",
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "category_name",
        "seller_state",
        "quantity",
        "total_price",
        "total_freight_value",
    )


def sales_cube(mart: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue of a sales mart for every choice of month, category and state.

    ``by_month``, ``by_category`` and ``by_state`` tell a total over a dimension from lines whose value
    in it is unknown.  Lines are added up by order and buyer first, so the eight groupings take in
    fewer rows.  Ids are only counted, so 128-bit digests stand for them: each of the groupings sends
    every order and buyer, and hexadecimal ids are twice as long.
    """
    dimensions = {"by_month": "sales_month", "by_category": "category_name", "by_state": "customer_state"}
    per_order = (
        mart.withColumn("sales_month", F.trunc("purchase_date", "month"))
        .withColumns({name: F.unhex(F.md5(name)) for name in ("order_id", "customer_unique_id")})
        .groupBy(*dimensions.values(), "order_id", "customer_unique_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    )
    totals = per_order.cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in dimensions.items()],
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
    )
    return totals.select(*dimensions, *dimensions.values(), "orders", "buyers", "units", "revenue")


def person_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The postal prefixes that each person's orders went to, as stays that follow each other without gaps.

    Of several prefixes at one instant the smallest counts.  The orders of a person who has very many
    are spread over tasks.
    """
    person, prefix = "customer_unique_id", "customer_zip_code_prefix"
    known = customers.where(F.col(person).isNotNull() & F.col(prefix).isNotNull()).select("customer_id", person, prefix).distinct()
    sightings = (
        orders.select("customer_id", F.col("order_purchase_timestamp").alias("valid_from"))
        .where("valid_from IS NOT NULL")
        .distinct()
        .join(known, "customer_id")
        .groupBy(person, "valid_from")
        .agg(F.min(prefix).alias(prefix))
    )
    moved = F.lit(1) - F.col("before").eqNullSafe(F.col(prefix)).cast("int")
    numbered = Slices.of(sightings, [person], ["valid_from"]).last("before", F.col(prefix), inclusive=False).with_columns(moved=moved)
    stays = numbered.sums("version", F.col("moved")).result().where("moved = 1").withColumn("version", F.col("version").cast("int"))
    following = stays.select(person, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return stays.join(following, [person, "version"], "left").select(
        person, "version", prefix, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )
