-- Order ids with more than one raw item row; NULL ids form one group.
SELECT order_id, count(*) AS row_count FROM raw_order_items GROUP BY order_id HAVING count(*) > 1
