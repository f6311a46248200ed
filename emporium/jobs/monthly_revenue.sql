-- Orders, goods value and freight per purchase month of the order facts.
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
facts AS (
  SELECT o.order_id, o.order_purchase_timestamp AS order_date,
         sum(l.total_price) AS total_order_value, sum(l.total_freight_value) AS total_freight_value
  FROM orders o LEFT JOIN lines l ON o.order_id = l.order_id
  GROUP BY o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_status, o.days_from_purchase_to_delivery
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(total_order_value), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(total_freight_value), 0) AS DECIMAL(18,2)) AS freight
FROM facts WHERE order_date IS NOT NULL GROUP BY 1
