-- Raw values that would not fit their silver column types.
WITH typ AS (
  SELECT * FROM (
    SELECT 'customer' AS table_name, 'customer_id' AS column_name, count(*) FILTER (length(rtrim(customer_id)) > 50) AS row_count FROM raw_customers
    UNION ALL SELECT 'customer', 'customer_unique_id', count(*) FILTER (length(rtrim(customer_unique_id)) > 50) FROM raw_customers
    UNION ALL SELECT 'customer', 'customer_zip_code_prefix', count(*) FILTER (length(rtrim(customer_zip_code_prefix)) > 255) FROM raw_customers
    UNION ALL SELECT 'customer', 'customer_city', count(*) FILTER (length(rtrim(customer_city)) > 100) FROM raw_customers
    UNION ALL SELECT 'customer', 'customer_state', count(*) FILTER (length(rtrim(customer_state)) > 2) FROM raw_customers
    UNION ALL SELECT 'orders', 'order_id', count(*) FILTER (length(rtrim(order_id)) > 50) FROM raw_orders
    UNION ALL SELECT 'orders', 'customer_id', count(*) FILTER (length(rtrim(customer_id)) > 50) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_status', count(*) FILTER (length(rtrim(order_status)) > 50) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_purchase_timestamp', count(*) FILTER ((order_purchase_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_approved_at', count(*) FILTER ((order_approved_at IS NOT NULL AND NOT coalesce(regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_delivered_carrier_date', count(*) FILTER ((order_delivered_carrier_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_delivered_customer_date', count(*) FILTER ((order_delivered_customer_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_orders
    UNION ALL SELECT 'orders', 'order_estimated_delivery_date', count(*) FILTER ((order_estimated_delivery_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_orders
    UNION ALL SELECT 'products', 'product_id', count(*) FILTER (length(rtrim(p.product_id)) > 50) FROM raw_products p
    UNION ALL SELECT 'products', 'product_category_name', count(*) FILTER (length(rtrim(c.product_category_name_english)) > 255)
      FROM raw_products p LEFT JOIN raw_category_names c ON p.product_category_name = c.product_category_name
    UNION ALL SELECT 'products', 'product_photos_qty', count(*) FILTER ((product_photos_qty >= 2147483648 OR product_photos_qty <= -2147483649)) FROM raw_products
    UNION ALL SELECT 'products', 'product_weight_g', count(*) FILTER (abs(product_weight_g) >= 100000000) FROM raw_products
    UNION ALL SELECT 'products', 'product_length_cm', count(*) FILTER (abs(product_length_cm) >= 100000000) FROM raw_products
    UNION ALL SELECT 'products', 'product_height_cm', count(*) FILTER (abs(product_height_cm) >= 100000000) FROM raw_products
    UNION ALL SELECT 'products', 'product_width_cm', count(*) FILTER (abs(product_width_cm) >= 100000000) FROM raw_products
    UNION ALL SELECT 'sellers', 'seller_id', count(*) FILTER (length(rtrim(seller_id)) > 50) FROM raw_sellers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', count(*) FILTER (length(rtrim(seller_zip_code_prefix)) > 255) FROM raw_sellers
    UNION ALL SELECT 'sellers', 'seller_city', count(*) FILTER (length(rtrim(seller_city)) > 100) FROM raw_sellers
    UNION ALL SELECT 'sellers', 'seller_state', count(*) FILTER (length(rtrim(seller_state)) > 2) FROM raw_sellers
    UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (length(rtrim(order_id)) > 50) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (length(rtrim(product_id)) > 50) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (length(rtrim(seller_id)) > 50) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'shipping_limit_date', count(*) FILTER ((shipping_limit_date IS NOT NULL AND NOT coalesce(regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'price', count(*) FILTER (abs(price) >= 100000000) FROM raw_order_items
    UNION ALL SELECT 'order_items', 'freight_value', count(*) FILTER (abs(freight_value) >= 100000000) FROM raw_order_items
    UNION ALL SELECT 'orders_payments', 'order_id', count(*) FILTER (length(rtrim(order_id)) > 50) FROM raw_payments
    UNION ALL SELECT 'orders_payments', 'payment_type', count(*) FILTER (length(rtrim(payment_type)) > 255) FROM raw_payments
    UNION ALL SELECT 'orders_payments', 'payment_installments', count(*) FILTER ((payment_installments >= 2147483648 OR payment_installments <= -2147483649)) FROM raw_payments
    UNION ALL SELECT 'orders_payments', 'payment_value', count(*) FILTER (abs(payment_value) >= 100000000) FROM raw_payments
  ) WHERE row_count > 0
)
SELECT * FROM typ
