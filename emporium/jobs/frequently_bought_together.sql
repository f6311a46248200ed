-- Product pairs that share a basket, with how much more often than by chance.
WITH basket AS (
  SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), product AS (SELECT product_id, count(*) AS orders FROM basket GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(pa.orders) AS orders_a, any_value(pb.orders) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket) / (any_value(pa.orders) * any_value(pb.orders)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN product pa ON pa.product_id = a.product_id JOIN product pb ON pb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
