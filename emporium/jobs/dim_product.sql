-- Gold product dimension.
SELECT p.product_id, c.product_category_name_english AS category_name
FROM raw_products p LEFT JOIN raw_category_names c ON p.product_category_name = c.product_category_name
WHERE p.product_category_name IS NOT NULL
