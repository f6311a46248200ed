-- Persons per first-purchase month and how many buy in each later month.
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
), pers AS (
  SELECT DISTINCT o.order_id, o.order_purchase_timestamp, c.customer_unique_id
  FROM orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_unique_id IS NOT NULL) c
    ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL
),
pm AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
       FROM pers WHERE order_purchase_timestamp IS NOT NULL),
c AS (SELECT customer_unique_id, month, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM pm)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS persons
FROM c GROUP BY 1, 2
