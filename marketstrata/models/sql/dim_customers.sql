SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code_prefix,
       lat AS customer_lat, lng AS customer_lng
FROM stg_customers LEFT JOIN stg_geolocation ON zip_code_prefix = customer_zip_code_prefix
