-- Units, goods revenue and freight per shipping-limit day.
SELECT CAST(CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS DATE) AS ship_date, count(*) AS units,
       CAST(sum(TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(TRY_CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(10,2))) AS DECIMAL(18,2)) AS freight
FROM raw_order_items
WHERE CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
GROUP BY 1
