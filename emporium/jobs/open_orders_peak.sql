-- Per seller, the most orders open at one instant of a purchase, the first such instant, and those without a receipt.
WITH span AS (
  SELECT order_id, min(order_purchase_timestamp) AS opened, min(order_delivered_customer_date) AS closed
  FROM {{clean_orders}} WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING NOT coalesce(bool_or(lower(rtrim(order_status)) IN ('canceled', 'unavailable')), false) AND opened IS NOT NULL AND (closed IS NULL OR closed > opened)
), served AS (
  SELECT DISTINCT seller_id, order_id, opened, closed FROM raw_order_items JOIN span USING (order_id) WHERE seller_id IS NOT NULL
), instant AS (
  SELECT a.seller_id, a.opened, count(*) AS n
  FROM (SELECT DISTINCT seller_id, opened FROM served) a
  JOIN served b ON b.seller_id = a.seller_id AND b.opened <= a.opened AND (b.closed IS NULL OR b.closed > a.opened)
  GROUP BY ALL
)
SELECT seller_id, max(n) AS peak_orders, arg_min(opened, (-n, opened)) AS peak_since,
       (SELECT count(*) FROM served s WHERE s.seller_id = i.seller_id AND s.closed IS NULL) AS still_open
FROM instant i GROUP BY seller_id
