-- customer_unique_id values that are NULL or shared by several customer rows.
WITH customer AS (SELECT * FROM raw_customers), uq AS (
  SELECT customer_unique_id, count(*) AS row_count FROM customer GROUP BY customer_unique_id
  HAVING customer_unique_id IS NULL OR count(*) > 1
)
SELECT * FROM uq
