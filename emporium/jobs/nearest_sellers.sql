-- The three nearest seller prefixes of every customer prefix, found by comparing all of them.
WITH place AS (
  SELECT zip_code_prefix AS prefix, radians(lat) AS lat, radians(lng) AS lng FROM {{zip_centroids}}
), seller AS (
  SELECT seller_zip_code_prefix AS prefix, lat, lng, count(DISTINCT seller_id) AS sellers
  FROM raw_sellers JOIN place ON prefix = seller_zip_code_prefix GROUP BY ALL
), customer AS (
  SELECT DISTINCT prefix, lat, lng FROM raw_customers JOIN place ON prefix = customer_zip_code_prefix
), pair AS (
  SELECT c.prefix AS customer_prefix, s.prefix AS seller_prefix, sellers,
         2 * 6371 * asin(sqrt(least(1, pow(sin((c.lat - s.lat) / 2), 2) + cos(c.lat) * cos(s.lat) * pow(sin((c.lng - s.lng) / 2), 2)))) AS distance_km
  FROM customer c, seller s
)
SELECT customer_prefix, CAST(row_number() OVER (PARTITION BY customer_prefix ORDER BY distance_km, seller_prefix) AS INTEGER) AS nearness,
       seller_prefix, distance_km, sellers
FROM pair QUALIFY nearness <= 3
