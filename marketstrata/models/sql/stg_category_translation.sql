SELECT trim(_product_category_name, ' ') AS product_category_name,
       trim(product_category_name_english, ' ') AS product_category_name_english
FROM raw_category_translation
