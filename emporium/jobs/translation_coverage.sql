-- Product rows paired with a matching lookup row.
SELECT count(*) AS total_products
FROM raw_products p JOIN raw_category_names c ON p.product_category_name = c.product_category_name
