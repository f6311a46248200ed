-- Silver order lines: unit rows collapsed per order, product, seller, shipping limit, price and freight,
-- numbered 1..n in the order of all their columns, NULLs first.
WITH lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
)
SELECT CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, seller_id NULLS FIRST,
         shipping_limit_date NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST,
         total_freight_value NULLS FIRST, quantity NULLS FIRST, total_price NULLS FIRST) AS BIGINT) AS order_item_pk,
       *
FROM lines
