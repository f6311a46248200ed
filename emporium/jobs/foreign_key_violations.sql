-- Silver child rows whose reference has no parent.
WITH orders AS (
SELECT * FROM {{clean_orders}}
), lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
),
customer AS (SELECT * FROM raw_customers),
sellers AS (SELECT * FROM raw_sellers),
products AS (
  SELECT p.product_id, c.product_category_name_english AS product_category_name
  FROM raw_products p LEFT JOIN raw_category_names c ON p.product_category_name = c.product_category_name
  WHERE p.product_category_name IS NOT NULL
),
payments AS (
  SELECT order_id, payment_type, TRY_CAST(payment_installments AS INTEGER) AS payment_installments,
         TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM raw_payments
), fk AS (
  SELECT 'orders.customer_id' AS relation, o.customer_id AS key_value FROM orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'order_items.order_id', l.order_id FROM lines l
  WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id)
  UNION ALL SELECT 'order_items.seller_id', l.seller_id FROM lines l
  WHERE l.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id)
  UNION ALL SELECT 'orders_payments.order_id', p.order_id FROM payments p
  WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = p.order_id)
)
SELECT * FROM fk
