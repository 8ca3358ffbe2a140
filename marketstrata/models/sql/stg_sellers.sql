SELECT seller_id, read_integer(seller_zip_code_prefix) AS seller_zip_code_prefix,
       trim(seller_city, ' ') AS seller_city, trim(seller_state, ' ') AS seller_state
FROM raw_sellers
