"""Business analytics over the silver and gold frames.

Each report aggregates before it joins wherever the semantics allow: lines are
summed per product, per order or per (order, seller) first, so joins meet one
row per key and a hot product or seller is folded by map-side combining
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import TOTAL
from emporium.functions.text import is_status
from emporium.operators.topk import top_n, top_n_per_group


def _money_sum(c: str):
    """Sum of a decimal column, NULLs skipped, 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Orders, goods value and freight per purchase month of the order facts."""
    month = F.trunc(F.col("order_date").cast("date"), "month")
    return (
        facts.where(F.col("order_date").isNotNull())
        .groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _money_sum("total_order_value").alias("revenue"),
            _money_sum("total_freight_value").alias("freight"),
        )
    )


def product_categories(dim_product: DataFrame) -> DataFrame:
    """One category per product id: the smallest non-NULL name."""
    return (
        dim_product.where(F.col("category_name").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_name").alias("category_name"))
    )


def revenue_by_category(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines, units and goods revenue per English category; NULL is its own group."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("total_price").alias("revenue"),
    )
    joined = per_product.join(product_categories(dim_product), "product_id", "left")
    return joined.groupBy("category_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("units").cast("long").alias("units"),
        _money_sum("revenue").alias("revenue"),
    )


def seller_performance(lines: DataFrame) -> DataFrame:
    """Per seller: distinct orders, units, goods revenue and freight."""
    return lines.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("distinct_orders"),
        F.sum("quantity").cast("long").alias("units"),
        _money_sum("total_price").alias("revenue"),
        _money_sum("total_freight_value").alias("freight"),
    )


def top_sellers_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest goods revenue, ties broken by seller id."""
    perf = seller_performance(lines).where(F.col("seller_id").isNotNull())
    ranked = top_n(perf, [F.col("revenue").desc(), F.col("seller_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "seller_id", "revenue")


def seller_states(sellers: DataFrame) -> DataFrame:
    """One state per seller: upper-cased, right-trimmed, smallest when rows differ."""
    return sellers.groupBy("seller_id").agg(
        F.min(F.upper(F.rtrim("seller_state"))).alias("seller_state")
    )


def customer_states(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(
        F.min(F.upper(F.rtrim("customer_state"))).alias("customer_state")
    )


def top_sellers_per_state(lines: DataFrame, sellers: DataFrame, n: int = 3) -> DataFrame:
    """Per seller state, the ``n`` sellers with the highest goods revenue."""
    perf = seller_performance(lines).where(F.col("seller_id").isNotNull())
    states = seller_states(sellers).where(F.col("seller_state").isNotNull())
    joined = perf.join(states, "seller_id")
    ranked = top_n_per_group(
        joined, ["seller_state"], [F.col("revenue").desc(), F.col("seller_id").asc()], n
    )
    return ranked.select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state and the share received after the estimate day."""
    received = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    delivered = orders.where(
        is_status("order_status", "delivered") & received.isNotNull() & estimate.isNotNull()
    ).distinct()
    states = customer_states(customers).where(F.col("customer_state").isNotNull())
    late = F.to_date(received) > F.to_date(estimate)
    agg = delivered.join(states, "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if(late).alias("late_orders")
    )
    return agg.withColumn(
        "late_share", F.col("late_orders").cast("double") / F.col("delivered_orders")
    )


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, value and mean instalments per normalised payment type."""
    kind = F.lower(F.trim(F.col("payment_type")))
    return payments.groupBy(kind.alias("payment_type")).agg(
        F.count(F.lit(1)).alias("payments"),
        _money_sum("payment_value").alias("total_value"),
        F.avg("payment_installments").cast("double").alias("avg_installments"),
    )


def order_persons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with a non-NULL id joined to the persons of their customer id."""
    persons = (
        customers.where(F.col("customer_unique_id").isNotNull())
        .select("customer_id", "customer_unique_id")
        .distinct()
    )
    return orders.where(F.col("order_id").isNotNull()).join(persons, "customer_id")


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with at least two distinct orders, with their first and last purchase."""
    purchase = F.col("order_purchase_timestamp")
    per_person = order_persons(orders, customers).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.min(purchase).alias("first_purchase"),
        F.max(purchase).alias("last_purchase"),
    )
    return per_person.where(F.col("orders") >= 2)


def order_basket_size(lines: DataFrame) -> DataFrame:
    """How many orders hold 1, 2, 3, ... units."""
    per_order = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    return per_order.groupBy("units").agg(F.count(F.lit(1)).alias("orders"))


def state_freight_flows(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Units and freight from seller state to customer state; unknown states are NULL."""
    order_state = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", "customer_id")
        .join(customer_states(customers), "customer_id", "left")
        .groupBy("order_id")
        .agg(F.min("customer_state").alias("customer_state"))
    )
    per_order = lines.groupBy("order_id", "seller_id").agg(
        F.sum("quantity").alias("units"), F.sum("total_freight_value").alias("freight")
    )
    # Summed per seller and customer state before the seller's state is joined: a large seller has a row per state.
    per_state = per_order.join(order_state, "order_id", "left").groupBy("seller_id", "customer_state").agg(
        F.sum("units").alias("units"), F.sum("freight").alias("freight")
    )
    joined = per_state.join(seller_states(sellers), "seller_id", "left")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.sum("units").cast("long").alias("units"), _money_sum("freight").alias("freight")
    )


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per first-purchase month and how many buy in each later month.

    Purchases are reduced to distinct (person, month) pairs first, so the
    window that finds each person's first month sees at most one row per
    month of activity.
    """
    purchase = F.col("order_purchase_timestamp")
    months = (
        order_persons(orders.where(purchase.isNotNull()), customers)
        .select("customer_unique_id", F.trunc(purchase.cast("date"), "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    with_cohort = months.withColumn("cohort_month", cohort)
    after = F.months_between("month", "cohort_month").cast("int")
    return with_cohort.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("persons")
    )


def review_score_by_delivery(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count and mean score for orders received late, on time, or not received."""
    received = F.col("order_delivered_customer_date")
    estimate = F.col("order_estimated_delivery_date")
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.bool_or(F.coalesce(F.to_date(received) > F.to_date(estimate), F.lit(False))).alias("late"),
            F.bool_or(received.isNotNull()).alias("received"),
        )
    )
    scored = (
        reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
    )
    outcome = (
        F.when(F.col("late"), "late").when(F.col("received"), "on_time").otherwise("not_received")
    )
    return scored.join(per_order, "order_id").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Point count and mean coordinates per postal prefix."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
    )


def distinct_products_per_seller(items: DataFrame) -> DataFrame:
    """Number of distinct non-NULL products per seller, NULL seller included."""
    pairs = items.select("seller_id", "product_id").distinct()
    return pairs.groupBy("seller_id").agg(F.count("product_id").alias("products"))
