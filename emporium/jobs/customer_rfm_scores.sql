-- Recency, frequency and spend of every person, each scored from 1 to 5.
WITH bought AS (
  SELECT c.customer_unique_id, o.order_id, max(o.order_purchase_timestamp) AS last_purchase
  FROM {{clean_orders}} o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_unique_id IS NOT NULL) c USING (customer_id)
  WHERE o.order_id IS NOT NULL GROUP BY ALL
), spent AS (
  SELECT order_id, sum(total_price) AS spend FROM {{consolidate_order_items}} GROUP BY order_id
), persons AS (
  SELECT customer_unique_id, max(last_purchase) AS last_purchase, count(*) AS orders, CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS spend
  FROM bought LEFT JOIN spent USING (order_id) GROUP BY customer_unique_id HAVING max(last_purchase) IS NOT NULL
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM persons
