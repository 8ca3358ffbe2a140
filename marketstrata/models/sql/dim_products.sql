SELECT product_id, product_category_name,
       ifnull(product_category_name_english, 'unknown') AS product_category_name_english,
       stg_products.* EXCLUDE (product_id, product_category_name)
FROM stg_products LEFT JOIN stg_category_translation USING (product_category_name)
