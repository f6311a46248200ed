-- Orders of both deliveries whose payments differ from goods value plus freight.
WITH raw_orders AS (
  SELECT * FROM raw_orders UNION ALL BY NAME SELECT * EXCLUDE (arrival_no) FROM next_orders
), raw_order_items AS (
  SELECT * FROM raw_order_items UNION ALL BY NAME SELECT * FROM next_order_items
), raw_payments AS (
  SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM next_payments
), value AS (
  SELECT order_id, coalesce(sum(total_price), 0) + coalesce(sum(total_freight_value), 0) AS amount
  FROM {{consolidate_order_items}} GROUP BY order_id
), paid AS (
  SELECT order_id, coalesce(sum(payment_value), 0) AS amount FROM {{clean_payments}} GROUP BY order_id
), both_amounts AS (
  SELECT o.order_id, CAST(coalesce(v.amount, 0) AS DECIMAL(18,2)) AS order_value, CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS paid_value
  FROM (SELECT DISTINCT order_id FROM {{clean_orders}} WHERE order_id IS NOT NULL) o
  LEFT JOIN value v USING (order_id) LEFT JOIN paid p USING (order_id)
)
SELECT *, CAST(paid_value - order_value AS DECIMAL(18,2)) AS difference FROM both_amounts WHERE order_value <> paid_value
