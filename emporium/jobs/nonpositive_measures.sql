-- Raw products with photos, weight, height or width of zero or less (length not tested).
SELECT product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM raw_products
WHERE product_photos_qty <= 0 OR product_weight_g <= 0 OR product_height_cm <= 0 OR product_width_cm <= 0
