-- First five raw orders by id, then every other column, NULLs first.
SELECT * FROM raw_orders
ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, order_status NULLS FIRST,
  order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
  order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST
LIMIT 5
