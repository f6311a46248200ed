-- Raw orders lacking an id, purchase time or estimate, once per missing column.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, 'order_id' AS missing_column FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, 'order_purchase_timestamp' FROM raw_orders WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, 'order_estimated_delivery_date' FROM raw_orders WHERE order_estimated_delivery_date IS NULL
