-- Raw item rows whose price is missing, zero or negative.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM raw_order_items WHERE price IS NULL OR price <= 0
