SELECT count(*) AS customer_rows, count(DISTINCT customer_id) AS customer_id_distinct,
       count(DISTINCT customer_unique_id) AS real_customers
FROM raw_customers
