SELECT seller_id, seller_city, seller_state, seller_zip_code_prefix, lat AS seller_lat, lng AS seller_lng
FROM stg_sellers LEFT JOIN stg_geolocation ON zip_code_prefix = seller_zip_code_prefix
