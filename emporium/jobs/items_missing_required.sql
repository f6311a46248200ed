-- Raw item rows lacking an order, product, seller or shipping limit, once per missing column.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, 'order_id' AS missing_column FROM raw_order_items WHERE order_id IS NULL
UNION ALL SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, 'product_id' FROM raw_order_items WHERE product_id IS NULL
UNION ALL SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, 'seller_id' FROM raw_order_items WHERE seller_id IS NULL
UNION ALL SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, 'shipping_limit_date' FROM raw_order_items WHERE shipping_limit_date IS NULL
