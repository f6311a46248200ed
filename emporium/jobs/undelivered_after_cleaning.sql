-- Cleaned orders that still lack a receipt time.
WITH c AS (
SELECT * FROM {{clean_orders}}
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
FROM c WHERE order_delivered_customer_date IS NULL
