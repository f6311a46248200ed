-- Per seller, delivered orders, those received after the estimated day, and a rank by their share.
WITH delivered AS (
  SELECT order_id, bool_or(CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS late
  FROM {{clean_orders}}
  WHERE lower(rtrim(order_status)) = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  GROUP BY order_id
), shares AS (
  SELECT seller_id, count(*) AS delivered_orders, count_if(late) AS late_orders, count_if(late) / count(*) AS late_share
  FROM (SELECT DISTINCT order_id, seller_id FROM raw_order_items WHERE seller_id IS NOT NULL) JOIN delivered USING (order_id)
  GROUP BY seller_id
)
SELECT *, rank() OVER (ORDER BY late_share) AS reliability_rank FROM shares
