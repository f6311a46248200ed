-- Gold customer dimension.
SELECT customer_id, coalesce(array_to_string(list_transform(regexp_extract_all(rtrim(customer_city), '[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+'), lambda x: upper(x[1]) || lower(x[2:])), ''), '') AS city, rtrim(customer_state) AS state
FROM raw_customers
