-- Missing values (NULL, or NaN for doubles) per raw column.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (customer_id IS NULL) AS null_count FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) FILTER (customer_unique_id IS NULL) AS null_count FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) FILTER (customer_zip_code_prefix IS NULL) AS null_count FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 'customer_city' AS column_name, count(*) FILTER (customer_city IS NULL) AS null_count FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 'customer_state' AS column_name, count(*) FILTER (customer_state IS NULL) AS null_count FROM raw_customers
UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) FILTER (geolocation_zip_code_prefix IS NULL) AS null_count FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) FILTER (geolocation_lat IS NULL OR isnan(geolocation_lat)) AS null_count FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) FILTER (geolocation_lng IS NULL OR isnan(geolocation_lng)) AS null_count FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) FILTER (geolocation_city IS NULL) AS null_count FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) FILTER (geolocation_state IS NULL) AS null_count FROM raw_geolocation
UNION ALL SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (order_id IS NULL) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (order_item_id IS NULL) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, count(*) FILTER (product_id IS NULL) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'seller_id' AS column_name, count(*) FILTER (seller_id IS NULL) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) FILTER (shipping_limit_date IS NULL) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'price' AS column_name, count(*) FILTER (price IS NULL OR isnan(price)) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'freight_value' AS column_name, count(*) FILTER (freight_value IS NULL OR isnan(freight_value)) AS null_count FROM raw_order_items
UNION ALL SELECT 'raw_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (order_id IS NULL) AS null_count FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 'payment_sequential' AS column_name, count(*) FILTER (payment_sequential IS NULL) AS null_count FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 'payment_type' AS column_name, count(*) FILTER (payment_type IS NULL) AS null_count FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 'payment_installments' AS column_name, count(*) FILTER (payment_installments IS NULL) AS null_count FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 'payment_value' AS column_name, count(*) FILTER (payment_value IS NULL OR isnan(payment_value)) AS null_count FROM raw_payments
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_id' AS column_name, count(*) FILTER (review_id IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'order_id' AS column_name, count(*) FILTER (order_id IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_score' AS column_name, count(*) FILTER (review_score IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) FILTER (review_comment_title IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) FILTER (review_comment_message IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) FILTER (review_creation_date IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) FILTER (review_answer_timestamp IS NULL) AS null_count FROM raw_reviews
UNION ALL SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (order_id IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (customer_id IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_status' AS column_name, count(*) FILTER (order_status IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) FILTER (order_purchase_timestamp IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_approved_at' AS column_name, count(*) FILTER (order_approved_at IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) FILTER (order_delivered_carrier_date IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) FILTER (order_delivered_customer_date IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) FILTER (order_estimated_delivery_date IS NULL) AS null_count FROM raw_orders
UNION ALL SELECT 'raw_products' AS table_name, 'product_id' AS column_name, count(*) FILTER (product_id IS NULL) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (product_category_name IS NULL) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_name_length' AS column_name, count(*) FILTER (product_name_length IS NULL OR isnan(product_name_length)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_description_length' AS column_name, count(*) FILTER (product_description_length IS NULL OR isnan(product_description_length)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_photos_qty' AS column_name, count(*) FILTER (product_photos_qty IS NULL OR isnan(product_photos_qty)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_weight_g' AS column_name, count(*) FILTER (product_weight_g IS NULL OR isnan(product_weight_g)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_length_cm' AS column_name, count(*) FILTER (product_length_cm IS NULL OR isnan(product_length_cm)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_height_cm' AS column_name, count(*) FILTER (product_height_cm IS NULL OR isnan(product_height_cm)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 'product_width_cm' AS column_name, count(*) FILTER (product_width_cm IS NULL OR isnan(product_width_cm)) AS null_count FROM raw_products
UNION ALL SELECT 'raw_sellers' AS table_name, 'seller_id' AS column_name, count(*) FILTER (seller_id IS NULL) AS null_count FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) FILTER (seller_zip_code_prefix IS NULL) AS null_count FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 'seller_city' AS column_name, count(*) FILTER (seller_city IS NULL) AS null_count FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 'seller_state' AS column_name, count(*) FILTER (seller_state IS NULL) AS null_count FROM raw_sellers
UNION ALL SELECT 'raw_category_names' AS table_name, 'product_category_name' AS column_name, count(*) FILTER (product_category_name IS NULL) AS null_count FROM raw_category_names
UNION ALL SELECT 'raw_category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) FILTER (product_category_name_english IS NULL) AS null_count FROM raw_category_names
