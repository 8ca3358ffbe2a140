SELECT product_id, trim(product_category_name, ' ') AS product_category_name,
       read_integer(product_name_lenght) AS product_name_length,
       read_integer(product_description_lenght) AS product_description_length,
       read_integer(product_photos_qty) AS product_photos_qty,
       read_integer(product_weight_g) AS product_weight_g,
       read_integer(product_length_cm) AS product_length_cm,
       read_integer(product_height_cm) AS product_height_cm,
       read_integer(product_width_cm) AS product_width_cm
FROM raw_products
