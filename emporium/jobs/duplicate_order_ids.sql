-- Order ids on more than one raw order row; NULL ids form one group.
SELECT order_id, count(*) AS row_count FROM raw_orders GROUP BY order_id HAVING count(*) > 1
