-- Silver customers: postal prefix as text, city in title case, state right-trimmed.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       coalesce(array_to_string(list_transform(regexp_extract_all(rtrim(customer_city), '[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+'), lambda x: upper(x[1]) || lower(x[2:])), ''), '') AS customer_city,
       rtrim(customer_state) AS customer_state
FROM raw_customers
