-- Gold order facts: every cleaned order row group with the sums of its lines.
WITH o AS (
SELECT * FROM {{clean_orders}}
), lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
)
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp AS order_date, o.order_status,
       CAST(sum(l.total_price) AS DECIMAL(18,2)) AS total_order_value,
       CAST(sum(l.total_freight_value) AS DECIMAL(18,2)) AS total_freight_value,
       o.days_from_purchase_to_delivery
FROM o LEFT JOIN lines l ON o.order_id = l.order_id
GROUP BY o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_status, o.days_from_purchase_to_delivery
