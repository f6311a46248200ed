-- Product ids on more than one raw product row.
SELECT product_id, count(*) AS row_count FROM raw_products GROUP BY product_id HAVING count(*) > 1
