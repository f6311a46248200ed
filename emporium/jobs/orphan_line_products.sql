-- Order lines whose product has no silver product row.
WITH lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
),
products AS (
  SELECT p.product_id FROM raw_products p WHERE p.product_category_name IS NOT NULL
)
SELECT l.order_id, l.product_id, l.seller_id, l.quantity
FROM lines l
WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
