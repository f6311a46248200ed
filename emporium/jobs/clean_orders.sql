-- Silver orders: abandoned orders dropped, gaps filled, carrier repaired, promised days added.
WITH p AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS ap,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS re,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es,
    raw_orders.*
  FROM raw_orders
)
SELECT order_id, customer_id, order_status,
  pu AS order_purchase_timestamp,
  CASE WHEN ap IS NULL AND lower(rtrim(order_status)) = 'delivered' THEN pu ELSE ap END AS order_approved_at,
  CASE WHEN ca < pu THEN pu + INTERVAL 1 HOUR ELSE coalesce(ca, re, es) END AS order_delivered_carrier_date,
  CASE WHEN re IS NULL AND lower(rtrim(order_status)) = 'delivered' THEN es ELSE re END AS order_delivered_customer_date,
  es AS order_estimated_delivery_date,
  CAST(date_diff('day', pu, es) AS INTEGER) AS days_from_purchase_to_delivery
FROM p
WHERE NOT coalesce(ap IS NULL AND (order_status IS NULL OR lower(rtrim(order_status)) = 'created'), false)
