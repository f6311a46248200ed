-- Rows written and violations found per silver table by a report-mode silver refresh.
WITH orders AS (
SELECT * FROM {{clean_orders}}
), lines AS (
  SELECT order_id, CAST(NULL AS INTEGER) AS order_item_id, product_id, seller_id, sh AS shipping_limit_date,
         TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) AS price, TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) AS freight_value,
         CAST(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_freight_value,
         CAST(count(*) AS INTEGER) AS quantity,
         CAST(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2)) * count(*) AS DECIMAL(18,2)) AS total_price
  FROM (SELECT *, CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS sh FROM raw_order_items) u
  GROUP BY order_id, product_id, seller_id, sh, price, freight_value
),
customer AS (SELECT * FROM raw_customers),
sellers AS (SELECT * FROM raw_sellers),
products AS (
  SELECT p.product_id, c.product_category_name_english AS product_category_name
  FROM raw_products p LEFT JOIN raw_category_names c ON p.product_category_name = c.product_category_name
  WHERE p.product_category_name IS NOT NULL
),
payments AS (
  SELECT order_id, payment_type, TRY_CAST(payment_installments AS INTEGER) AS payment_installments,
         TRY_CAST(CAST(payment_value AS VARCHAR) AS DECIMAL(10,2)) AS payment_value
  FROM raw_payments
), pk AS (
  SELECT 'customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM customer GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'orders', order_id, count(*) FROM orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'products', product_id, count(*) FROM products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
  UNION ALL SELECT 'sellers', seller_id, count(*) FROM sellers GROUP BY seller_id HAVING seller_id IS NULL OR count(*) > 1
), uq AS (
  SELECT customer_unique_id, count(*) AS row_count FROM customer GROUP BY customer_unique_id
  HAVING customer_unique_id IS NULL OR count(*) > 1
), fk AS (
  SELECT 'orders.customer_id' AS relation, o.customer_id AS key_value FROM orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'order_items.order_id', l.order_id FROM lines l
  WHERE l.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = l.order_id)
  UNION ALL SELECT 'order_items.seller_id', l.seller_id FROM lines l
  WHERE l.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = l.seller_id)
  UNION ALL SELECT 'orders_payments.order_id', p.order_id FROM payments p
  WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders o WHERE o.order_id = p.order_id)
), dom AS (
  SELECT 'orders' AS table_name, 'order_status' AS column_name, order_status AS value FROM orders
  WHERE order_status IS NOT NULL AND lower(rtrim(order_status)) NOT IN ('approved','delivered','created','invoiced','processing','unavailable','canceled','shipped')
  UNION ALL SELECT 'orders_payments', 'payment_type', payment_type FROM payments
  WHERE payment_type IS NOT NULL AND lower(rtrim(payment_type)) NOT IN ('boleto','credit_card','debit_card','not_defined','voucher')
), inst AS (
  SELECT order_id, payment_type, payment_installments, payment_value FROM payments WHERE payment_installments <= 0
), typ AS (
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
),
counts AS (
  SELECT table_name, 'primary_key' AS rule, count(*) AS n FROM pk GROUP BY table_name
  UNION ALL SELECT 'customer', 'unique', count(*) FROM uq
  UNION ALL SELECT split_part(relation, '.', 1), 'foreign_key', count(*) FROM fk GROUP BY 1
  UNION ALL SELECT table_name, 'domain', count(*) FROM dom GROUP BY table_name
  UNION ALL SELECT 'orders_payments', 'check', count(*) FROM inst
  UNION ALL SELECT table_name, 'type', sum(row_count) FROM typ GROUP BY table_name
),
grid AS (
  SELECT * FROM (VALUES
    ('customer', 'primary_key'), ('customer', 'unique'), ('customer', 'foreign_key'), ('customer', 'domain'), ('customer', 'check'), ('customer', 'type'),
    ('orders', 'primary_key'), ('orders', 'unique'), ('orders', 'foreign_key'), ('orders', 'domain'), ('orders', 'check'), ('orders', 'type'),
    ('products', 'primary_key'), ('products', 'unique'), ('products', 'foreign_key'), ('products', 'domain'), ('products', 'check'), ('products', 'type'),
    ('sellers', 'primary_key'), ('sellers', 'unique'), ('sellers', 'foreign_key'), ('sellers', 'domain'), ('sellers', 'check'), ('sellers', 'type'),
    ('order_items', 'primary_key'), ('order_items', 'unique'), ('order_items', 'foreign_key'), ('order_items', 'domain'), ('order_items', 'check'), ('order_items', 'type'),
    ('orders_payments', 'primary_key'), ('orders_payments', 'unique'), ('orders_payments', 'foreign_key'), ('orders_payments', 'domain'), ('orders_payments', 'check'), ('orders_payments', 'type')
  ) g(table_name, rule)
),
per_rule AS (
  SELECT g.table_name, g.rule, coalesce(sum(c.n), 0) AS violations
  FROM grid g LEFT JOIN counts c ON g.table_name = c.table_name AND g.rule = c.rule
  GROUP BY g.table_name, g.rule
),
written AS (
  SELECT 'customer' AS table_name, count(*) AS rows_written FROM customer
  UNION ALL SELECT 'orders', count(*) FROM orders
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'sellers', count(*) FROM sellers
  UNION ALL SELECT 'order_items', count(*) FROM lines
  UNION ALL SELECT 'orders_payments', count(*) FROM payments
)
SELECT w.table_name, w.rows_written, CAST(sum(p.violations) AS BIGINT) AS violations
FROM written w JOIN per_rule p ON w.table_name = p.table_name
GROUP BY w.table_name, w.rows_written
