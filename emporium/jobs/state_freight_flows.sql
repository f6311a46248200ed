-- Units and freight from seller state to customer state.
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
cst AS (SELECT customer_id, min(upper(rtrim(customer_state))) AS customer_state FROM raw_customers GROUP BY customer_id),
ost AS (SELECT o.order_id, min(cst.customer_state) AS customer_state
        FROM orders o LEFT JOIN cst ON o.customer_id = cst.customer_id
        WHERE o.order_id IS NOT NULL GROUP BY o.order_id),
sst AS (SELECT seller_id, min(upper(rtrim(seller_state))) AS seller_state FROM raw_sellers GROUP BY seller_id)
SELECT sst.seller_state, ost.customer_state, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(l.total_freight_value), 0) AS DECIMAL(18,2)) AS freight
FROM lines l LEFT JOIN ost ON l.order_id = ost.order_id LEFT JOIN sst ON l.seller_id = sst.seller_id
GROUP BY sst.seller_state, ost.customer_state
