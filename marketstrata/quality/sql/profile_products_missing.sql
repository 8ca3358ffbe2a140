SELECT count(*) AS total_rows, count(*) FILTER (product_category_name IS NULL) AS missing_category,
       count(*) FILTER (product_weight_g IS NULL) AS missing_weight
FROM raw_products
