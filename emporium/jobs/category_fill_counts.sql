-- All product rows and rows carrying a category.
SELECT count(*) AS total_rows, count(product_category_name) AS rows_with_category FROM raw_products
