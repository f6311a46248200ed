-- Newest load record per layer and table after a full refresh: bronze row and column counts
-- of each source, silver rows written per table and in total.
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
),
bronze AS (
  SELECT 'customers' AS table_name, count(*) AS n, 5 AS cols FROM raw_customers
  UNION ALL SELECT 'geolocation', count(*), 5 FROM raw_geolocation
  UNION ALL SELECT 'order_items', count(*), 7 FROM raw_order_items
  UNION ALL SELECT 'order_payments', count(*), 5 FROM raw_payments
  UNION ALL SELECT 'order_reviews', count(*), 7 FROM raw_reviews
  UNION ALL SELECT 'orders', count(*), 8 FROM raw_orders
  UNION ALL SELECT 'products', count(*), 9 FROM raw_products
  UNION ALL SELECT 'sellers', count(*), 4 FROM raw_sellers
  UNION ALL SELECT 'category_name_transactions', count(*), 2 FROM raw_category_names
),
written AS (
  SELECT 'customer' AS table_name, count(*) AS n FROM customer
  UNION ALL SELECT 'orders', count(*) FROM orders
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'sellers', count(*) FROM sellers
  UNION ALL SELECT 'order_items', count(*) FROM lines
  UNION ALL SELECT 'orders_payments', count(*) FROM payments
)
SELECT 'bronze' AS layer, table_name, true AS loaded, n AS rows_loaded, cols AS columns_loaded,
       CAST(NULL AS VARCHAR) AS error
FROM bronze
UNION ALL
SELECT 'silver', table_name, true, n, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM written
UNION ALL
SELECT 'silver', '*', true, sum(n), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR) FROM written
