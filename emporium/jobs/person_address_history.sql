-- The postal prefixes each person's orders went to, one row per stay.
WITH sightings AS (
  SELECT customer_unique_id, order_purchase_timestamp AS seen, min(customer_zip_code_prefix) AS prefix
  FROM {{clean_orders}} o JOIN {{clean_customers}} c ON o.customer_id = c.customer_id
  WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
  GROUP BY ALL
), moves AS (
  SELECT * FROM sightings QUALIFY prefix IS DISTINCT FROM lag(prefix) OVER (PARTITION BY customer_unique_id ORDER BY seen)
)
SELECT customer_unique_id, CAST(row_number() OVER person AS INTEGER) AS version, prefix AS customer_zip_code_prefix,
       seen AS valid_from, lead(seen) OVER person AS valid_to, lead(seen) OVER person IS NULL AS is_current
FROM moves WINDOW person AS (PARTITION BY customer_unique_id ORDER BY seen)
