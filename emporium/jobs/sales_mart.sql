-- Every order line with the attributes of its order, customer, product and seller.
WITH o AS (
  SELECT order_id, min(CAST(order_purchase_timestamp AS DATE)) AS purchase_date, min(customer_id) AS customer_id FROM {{clean_orders}} GROUP BY order_id
), c AS (
  SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(upper(rtrim(customer_state))) AS customer_state FROM raw_customers GROUP BY customer_id
), p AS (
  SELECT product_id, min(product_category_name) AS category_name FROM {{clean_products}} GROUP BY product_id
), s AS (
  SELECT seller_id, min(upper(rtrim(seller_state))) AS seller_state FROM raw_sellers GROUP BY seller_id
)
SELECT l.order_id, l.product_id, l.seller_id, purchase_date, o.customer_id, customer_unique_id, customer_state, category_name, seller_state,
       quantity, total_price, total_freight_value
FROM {{consolidate_order_items}} l LEFT JOIN o ON l.order_id = o.order_id LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN p ON l.product_id = p.product_id LEFT JOIN s ON l.seller_id = s.seller_id
