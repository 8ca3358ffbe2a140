SELECT customer_id, customer_unique_id, read_integer(customer_zip_code_prefix) AS customer_zip_code_prefix,
       trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state
FROM raw_customers
