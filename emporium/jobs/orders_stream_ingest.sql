-- Each distinct raw order row once.
SELECT DISTINCT * FROM raw_orders
