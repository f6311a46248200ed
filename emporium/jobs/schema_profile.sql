-- Position, name, Spark type and non-NULL count of every raw column, beside the table's rows.
SELECT 'raw_customers' AS table_name, 1 AS position, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id) AS non_null, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 2 AS position, 'customer_unique_id' AS column_name, 'string' AS data_type, count(customer_unique_id) AS non_null, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 3 AS position, 'customer_zip_code_prefix' AS column_name, 'string' AS data_type, count(customer_zip_code_prefix) AS non_null, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 4 AS position, 'customer_city' AS column_name, 'string' AS data_type, count(customer_city) AS non_null, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'raw_customers' AS table_name, 5 AS position, 'customer_state' AS column_name, 'string' AS data_type, count(customer_state) AS non_null, count(*) AS total_rows FROM raw_customers
UNION ALL SELECT 'raw_geolocation' AS table_name, 1 AS position, 'geolocation_zip_code_prefix' AS column_name, 'string' AS data_type, count(geolocation_zip_code_prefix) AS non_null, count(*) AS total_rows FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 2 AS position, 'geolocation_lat' AS column_name, 'double' AS data_type, count(geolocation_lat) AS non_null, count(*) AS total_rows FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 3 AS position, 'geolocation_lng' AS column_name, 'double' AS data_type, count(geolocation_lng) AS non_null, count(*) AS total_rows FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 4 AS position, 'geolocation_city' AS column_name, 'string' AS data_type, count(geolocation_city) AS non_null, count(*) AS total_rows FROM raw_geolocation
UNION ALL SELECT 'raw_geolocation' AS table_name, 5 AS position, 'geolocation_state' AS column_name, 'string' AS data_type, count(geolocation_state) AS non_null, count(*) AS total_rows FROM raw_geolocation
UNION ALL SELECT 'raw_order_items' AS table_name, 1 AS position, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 2 AS position, 'order_item_id' AS column_name, 'bigint' AS data_type, count(order_item_id) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 3 AS position, 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 4 AS position, 'seller_id' AS column_name, 'string' AS data_type, count(seller_id) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 5 AS position, 'shipping_limit_date' AS column_name, 'string' AS data_type, count(shipping_limit_date) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 6 AS position, 'price' AS column_name, 'double' AS data_type, count(price) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 7 AS position, 'freight_value' AS column_name, 'double' AS data_type, count(freight_value) AS non_null, count(*) AS total_rows FROM raw_order_items
UNION ALL SELECT 'raw_payments' AS table_name, 1 AS position, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null, count(*) AS total_rows FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 2 AS position, 'payment_sequential' AS column_name, 'bigint' AS data_type, count(payment_sequential) AS non_null, count(*) AS total_rows FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 3 AS position, 'payment_type' AS column_name, 'string' AS data_type, count(payment_type) AS non_null, count(*) AS total_rows FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 4 AS position, 'payment_installments' AS column_name, 'bigint' AS data_type, count(payment_installments) AS non_null, count(*) AS total_rows FROM raw_payments
UNION ALL SELECT 'raw_payments' AS table_name, 5 AS position, 'payment_value' AS column_name, 'double' AS data_type, count(payment_value) AS non_null, count(*) AS total_rows FROM raw_payments
UNION ALL SELECT 'raw_reviews' AS table_name, 1 AS position, 'review_id' AS column_name, 'string' AS data_type, count(review_id) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 2 AS position, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 3 AS position, 'review_score' AS column_name, 'bigint' AS data_type, count(review_score) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 4 AS position, 'review_comment_title' AS column_name, 'string' AS data_type, count(review_comment_title) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 5 AS position, 'review_comment_message' AS column_name, 'string' AS data_type, count(review_comment_message) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 6 AS position, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, count(review_creation_date) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_reviews' AS table_name, 7 AS position, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(review_answer_timestamp) AS non_null, count(*) AS total_rows FROM raw_reviews
UNION ALL SELECT 'raw_orders' AS table_name, 1 AS position, 'order_id' AS column_name, 'string' AS data_type, count(order_id) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 2 AS position, 'customer_id' AS column_name, 'string' AS data_type, count(customer_id) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 3 AS position, 'order_status' AS column_name, 'string' AS data_type, count(order_status) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 4 AS position, 'order_purchase_timestamp' AS column_name, 'string' AS data_type, count(order_purchase_timestamp) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 5 AS position, 'order_approved_at' AS column_name, 'string' AS data_type, count(order_approved_at) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 6 AS position, 'order_delivered_carrier_date' AS column_name, 'string' AS data_type, count(order_delivered_carrier_date) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 7 AS position, 'order_delivered_customer_date' AS column_name, 'string' AS data_type, count(order_delivered_customer_date) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 8 AS position, 'order_estimated_delivery_date' AS column_name, 'string' AS data_type, count(order_estimated_delivery_date) AS non_null, count(*) AS total_rows FROM raw_orders
UNION ALL SELECT 'raw_products' AS table_name, 1 AS position, 'product_id' AS column_name, 'string' AS data_type, count(product_id) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 2 AS position, 'product_category_name' AS column_name, 'string' AS data_type, count(product_category_name) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 3 AS position, 'product_name_length' AS column_name, 'double' AS data_type, count(product_name_length) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 4 AS position, 'product_description_length' AS column_name, 'double' AS data_type, count(product_description_length) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 5 AS position, 'product_photos_qty' AS column_name, 'double' AS data_type, count(product_photos_qty) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 6 AS position, 'product_weight_g' AS column_name, 'double' AS data_type, count(product_weight_g) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 7 AS position, 'product_length_cm' AS column_name, 'double' AS data_type, count(product_length_cm) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 8 AS position, 'product_height_cm' AS column_name, 'double' AS data_type, count(product_height_cm) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_products' AS table_name, 9 AS position, 'product_width_cm' AS column_name, 'double' AS data_type, count(product_width_cm) AS non_null, count(*) AS total_rows FROM raw_products
UNION ALL SELECT 'raw_sellers' AS table_name, 1 AS position, 'seller_id' AS column_name, 'string' AS data_type, count(seller_id) AS non_null, count(*) AS total_rows FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 2 AS position, 'seller_zip_code_prefix' AS column_name, 'string' AS data_type, count(seller_zip_code_prefix) AS non_null, count(*) AS total_rows FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 3 AS position, 'seller_city' AS column_name, 'string' AS data_type, count(seller_city) AS non_null, count(*) AS total_rows FROM raw_sellers
UNION ALL SELECT 'raw_sellers' AS table_name, 4 AS position, 'seller_state' AS column_name, 'string' AS data_type, count(seller_state) AS non_null, count(*) AS total_rows FROM raw_sellers
UNION ALL SELECT 'raw_category_names' AS table_name, 1 AS position, 'product_category_name' AS column_name, 'string' AS data_type, count(product_category_name) AS non_null, count(*) AS total_rows FROM raw_category_names
UNION ALL SELECT 'raw_category_names' AS table_name, 2 AS position, 'product_category_name_english' AS column_name, 'string' AS data_type, count(product_category_name_english) AS non_null, count(*) AS total_rows FROM raw_category_names
