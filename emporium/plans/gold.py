"""Silver to gold: the star schema.

Each mart is one Spark SQL statement over named inputs.  The same text backs
the DataFrame functions (inputs passed as DataFrames) and the published
catalog views (inputs named as silver tables), so the two cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DIM_CUSTOMER_SQL = """
SELECT customer_id, customer_city AS city, customer_state AS state
FROM {customer}
"""

DIM_PRODUCT_SQL = """
SELECT product_id, product_category_name AS category_name
FROM {products}
"""

# Order facts.  Lines are summed per order first (a map-side combined
# aggregation), then joined: equal to joining first and summing per order row
# group, because every row of a group shares its order_id.  Orders without
# lines keep NULL totals.  Orders without an id have no lines; they stay out of
# the join, where all of them would meet in one task.
FACT_ORDERS_SQL = """
WITH line_totals AS (
  SELECT order_id,
         SUM(total_price) AS goods,
         SUM(total_freight_value) AS freight
  FROM {order_items}
  WHERE order_id IS NOT NULL
  GROUP BY order_id
)
SELECT o.order_id,
       o.customer_id,
       o.order_purchase_timestamp AS order_date,
       o.order_status,
       CAST(SUM(t.goods) AS DECIMAL(18,2)) AS total_order_value,
       CAST(SUM(t.freight) AS DECIMAL(18,2)) AS total_freight_value,
       o.days_from_purchase_to_delivery
FROM {orders} o
LEFT JOIN line_totals t ON o.order_id = t.order_id
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_status,
         o.days_from_purchase_to_delivery
UNION ALL
SELECT DISTINCT n.order_id, n.customer_id, n.order_purchase_timestamp, n.order_status,
       CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2)), n.days_from_purchase_to_delivery
FROM {orders} n
WHERE n.order_id IS NULL
"""

FACT_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, quantity, price AS unit_price, total_price
FROM {order_items}
"""

# Gold view name -> (statement, silver inputs it names).
GOLD_VIEWS = {
    "dim_customer": (DIM_CUSTOMER_SQL, ("customer",)),
    "dim_product": (DIM_PRODUCT_SQL, ("products",)),
    "fact_orders": (FACT_ORDERS_SQL, ("orders", "order_items")),
    "fact_order_items": (FACT_ORDER_ITEMS_SQL, ("order_items",)),
}


def dim_customer(customer: DataFrame) -> DataFrame:
    """Customer dimension: customer id with its standardised city and state."""
    return customer.sparkSession.sql(DIM_CUSTOMER_SQL, customer=customer)


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension: product id with its English category name."""
    return products.sparkSession.sql(DIM_PRODUCT_SQL, products=products)


def fact_orders(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per distinct order row: purchase time, status, goods value, freight, days."""
    return orders.sparkSession.sql(FACT_ORDERS_SQL, orders=orders, order_items=order_items)


def fact_order_items(order_items: DataFrame) -> DataFrame:
    """Order-line facts: order, product, quantity, unit price and line total."""
    return order_items.sparkSession.sql(FACT_ORDER_ITEMS_SQL, order_items=order_items)


def view_statement(view: str, silver_schema: str, gold_schema: str) -> str:
    """``CREATE OR REPLACE VIEW`` text for a gold view over catalog silver tables."""
    sql, inputs = GOLD_VIEWS[view]
    body = sql.format(**{name: f"{silver_schema}.{name}" for name in inputs})
    return f"CREATE OR REPLACE VIEW {gold_schema}.{view} AS {body}"
