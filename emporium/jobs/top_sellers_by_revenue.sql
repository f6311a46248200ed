-- The ten sellers with the highest goods revenue.
WITH lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
), sp AS (
  SELECT seller_id, count(DISTINCT order_id) AS distinct_orders, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(total_freight_value), 0) AS DECIMAL(18,2)) AS freight
  FROM lines GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank, seller_id, revenue
FROM sp WHERE seller_id IS NOT NULL
ORDER BY revenue DESC, seller_id LIMIT 10
