SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state,
       city AS expected_city, state AS expected_state,
       CASE WHEN customer_zip_code_prefix IS NULL THEN 'bad_zip' WHEN zip_code_prefix IS NULL THEN 'unknown_zip'
            WHEN plain[1] <> plain[2] THEN 'other_state' WHEN plain[3] <> plain[4] THEN 'other_city' END AS problem
FROM (
    SELECT *, [regexp_replace(lower(strip_accents(name)), '[^a-z0-9]', '', 'g')
               FOR name IN [customer_state, state, customer_city, city]] AS plain
    FROM stg_customers LEFT JOIN stg_geolocation ON zip_code_prefix = customer_zip_code_prefix
)
WHERE problem IS NOT NULL
