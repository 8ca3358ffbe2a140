SELECT customer_unique_id,
       count(DISTINCT customer_id) OVER person AS customer_ids,
       count(DISTINCT customer_zip_code_prefix) OVER person AS zip_prefixes,
       count(DISTINCT order_id) OVER person AS orders,
       min(order_purchase_timestamp) OVER person AS first_purchase_at,
       max(order_purchase_timestamp) OVER person AS last_purchase_at,
       customer_zip_code_prefix, customer_city, customer_state, customer_lat, customer_lng
FROM dim_customers LEFT JOIN stg_orders USING (customer_id)
WHERE customer_unique_id IS NOT NULL
WINDOW person AS (PARTITION BY customer_unique_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id
    ORDER BY order_purchase_timestamp DESC, customer_id, customer_zip_code_prefix, customer_state, customer_city
) = 1
