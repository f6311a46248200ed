-- Order facts after the next delivery: its keys replace all earlier rows of the same key.
WITH next_last AS (
  SELECT * EXCLUDE (arrival_no) FROM next_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_no DESC) = 1
), raw_orders AS (
  SELECT * FROM raw_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM next_orders)
  UNION ALL BY NAME SELECT * FROM next_last
), raw_order_items AS (
  SELECT * FROM raw_order_items WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM next_order_items)
  UNION ALL BY NAME SELECT * FROM next_order_items
)
SELECT * FROM {{fact_orders}}
