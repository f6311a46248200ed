-- Orders, buyers, units and revenue for every choice of month, category and state.
SELECT grouping(sales_month) = 0 AS by_month, grouping(category_name) = 0 AS by_category, grouping(customer_state) = 0 AS by_state,
       sales_month, category_name, customer_state,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_price) AS DECIMAL(18, 2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', purchase_date) AS DATE) AS sales_month FROM {{sales_mart}})
GROUP BY CUBE (sales_month, category_name, customer_state)
