-- Silver sellers: postal prefix as text, city in title case.
SELECT seller_id, seller_zip_code_prefix,
       coalesce(array_to_string(list_transform(regexp_extract_all(rtrim(seller_city), '[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+'), lambda x: upper(x[1]) || lower(x[2:])), ''), '') AS seller_city, seller_state
FROM raw_sellers
