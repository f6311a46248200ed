-- Orders invoiced seven days or more before the latest purchase, neither canceled nor handed over in time.
WITH event AS (
  SELECT order_id, lower(rtrim(order_status)) AS status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier
  FROM (FROM raw_orders UNION ALL BY NAME SELECT * EXCLUDE (arrival_no) FROM next_orders)
)
SELECT order_id, min(approved) FILTER (status = 'invoiced' AND carrier IS NULL) AS invoiced_at, min(carrier) AS handed_over_at
FROM event WHERE order_id IS NOT NULL GROUP BY order_id
HAVING invoiced_at + INTERVAL 7 DAY <= (SELECT max(purchase) FROM event)
   AND (handed_over_at IS NULL OR handed_over_at > invoiced_at + INTERVAL 7 DAY)
   AND NOT coalesce(bool_or(status = 'canceled'), false)
