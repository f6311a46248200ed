-- Raw products whose category is not among the English names (NOT IN semantics).
SELECT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products
WHERE product_category_name NOT IN (SELECT product_category_name_english FROM raw_category_names)
