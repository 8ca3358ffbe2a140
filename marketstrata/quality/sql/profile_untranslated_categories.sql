SELECT product_category_name, count(*) AS product_rows
FROM raw_products ANTI JOIN raw_category_translation ON product_category_name = _product_category_name
WHERE product_category_name IS NOT NULL GROUP BY ALL
