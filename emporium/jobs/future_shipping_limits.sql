-- Raw item rows whose shipping limit is at or after 2025-01-01 00:00:00.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM raw_order_items
WHERE CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END >= TIMESTAMP '2025-01-01 00:00:00'
