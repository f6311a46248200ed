-- Silver products: categorised rows, English category, typed measures.
SELECT p.product_id, c.product_category_name_english AS product_category_name,
       TRY_CAST(trunc(p.product_photos_qty) AS INTEGER) AS product_photos_qty,
       TRY_CAST(CAST(p.product_weight_g AS VARCHAR) AS DECIMAL(10,2)) AS product_weight_g,
       TRY_CAST(CAST(p.product_length_cm AS VARCHAR) AS DECIMAL(10,2)) AS product_length_cm,
       TRY_CAST(CAST(p.product_height_cm AS VARCHAR) AS DECIMAL(10,2)) AS product_height_cm,
       TRY_CAST(CAST(p.product_width_cm AS VARCHAR) AS DECIMAL(10,2)) AS product_width_cm
FROM raw_products p LEFT JOIN raw_category_names c ON p.product_category_name = c.product_category_name
WHERE p.product_category_name IS NOT NULL
