SELECT model, key_value, count(*) AS row_count
FROM (
    SELECT 'dim_customers' AS model, customer_id AS key_value FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id FROM dim_products
    UNION ALL SELECT 'dim_sellers', seller_id FROM dim_sellers
    UNION ALL SELECT 'fct_orders', order_id FROM fct_orders
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
