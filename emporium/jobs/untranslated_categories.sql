-- Distinct categories that no lookup row translates.
SELECT DISTINCT p.product_category_name
FROM raw_products p
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_category_names c
                  WHERE c.product_category_name = p.product_category_name
                    AND c.product_category_name_english IS NOT NULL)
