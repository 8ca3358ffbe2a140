SELECT *, failures = 0 AS passed
FROM (
    SELECT 'delivered_before_purchase' AS test_name, 'singular' AS kind, count(*) AS failures
    FROM fct_orders WHERE order_delivered_customer_date < order_purchase_timestamp
    UNION ALL SELECT 'order_value_mismatch', 'singular', count(*)
    FROM fct_orders WHERE order_value <> items_value + freight_value
    UNION ALL SELECT 'delivered_without_lines', 'singular', count(*)
    FROM fct_orders ANTI JOIN fct_order_items USING (order_id) WHERE order_status = 'delivered'
    UNION ALL SELECT 'invalid_payment', 'singular', count(*)
    FROM stg_order_payments WHERE payment_type = 'not_defined' OR payment_installments = 0
    UNION ALL SELECT 'unknown_customer_zip', 'relationships', count(customer_zip_code_prefix)
    FROM dim_customers ANTI JOIN stg_geolocation ON customer_zip_code_prefix = zip_code_prefix
    UNION ALL SELECT 'unknown_seller_zip', 'relationships', count(seller_zip_code_prefix)
    FROM dim_sellers ANTI JOIN stg_geolocation ON seller_zip_code_prefix = zip_code_prefix
)
