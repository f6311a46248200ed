-- Distinct product id and English category over exact category matches.
SELECT DISTINCT p.product_id, c.product_category_name_english AS product_category_name
FROM raw_products p JOIN raw_category_names c ON p.product_category_name = c.product_category_name
