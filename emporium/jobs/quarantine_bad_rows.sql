-- Raw order rows breaking a silver rule, with the first rule broken.
SELECT order_id, reason FROM (
  SELECT order_id,
    CASE WHEN order_id IS NULL THEN 'null_key'
         WHEN length(order_id) > 50 THEN 'key_too_long'
         WHEN order_status IS NOT NULL AND lower(rtrim(order_status)) NOT IN
              ('approved','delivered','created','invoiced','processing','unavailable','canceled','shipped') THEN 'bad_status'
         WHEN (order_purchase_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) OR (order_approved_at IS NOT NULL AND NOT coalesce(regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) OR (order_delivered_carrier_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
              OR (order_delivered_customer_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) OR (order_estimated_delivery_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) THEN 'bad_time'
    END AS reason
  FROM raw_orders
) WHERE reason IS NOT NULL
