-- Great-circle distance and freight of every order and seller that serves it.
WITH shipment AS (
  SELECT order_id, seller_id, CAST(coalesce(sum(total_freight_value), 0) AS DECIMAL(18,2)) AS freight
  FROM {{consolidate_order_items}} WHERE order_id IS NOT NULL AND seller_id IS NOT NULL GROUP BY ALL
), customer AS (
  SELECT order_id, min(customer_zip_code_prefix) AS prefix FROM {{clean_orders}} JOIN raw_customers USING (customer_id) GROUP BY order_id
), seller AS (
  SELECT seller_id, min(seller_zip_code_prefix) AS prefix FROM raw_sellers GROUP BY seller_id
), place AS (
  SELECT zip_code_prefix AS prefix, radians(lat) AS lat, radians(lng) AS lng FROM {{zip_centroids}}
)
SELECT s.order_id, s.seller_id,
       CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN
         2 * 6371 * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lng - b.lng) / 2), 2)))) END AS distance_km,
       s.freight
FROM shipment s LEFT JOIN customer c USING (order_id) LEFT JOIN seller v USING (seller_id)
LEFT JOIN place a ON a.prefix = c.prefix LEFT JOIN place b ON b.prefix = v.prefix
