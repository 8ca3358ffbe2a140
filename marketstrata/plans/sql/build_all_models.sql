SELECT model, CASE WHEN model LIKE 'stg%' THEN 'staging' WHEN model LIKE 'bi%' THEN 'bi' ELSE 'core' END AS layer,
       if(layer = 'core', 'table', 'view') AS materialization, row_count
FROM (
    SELECT 'stg_orders' AS model, count(*) AS row_count FROM stg_orders
    UNION ALL SELECT 'stg_customers', count(*) FROM stg_customers
    UNION ALL SELECT 'stg_order_items', count(*) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', count(*) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', count(*) FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', count(*) FROM stg_products
    UNION ALL SELECT 'stg_sellers', count(*) FROM stg_sellers
    UNION ALL SELECT 'stg_geolocation', count(*) FROM stg_geolocation
    UNION ALL SELECT 'stg_category_translation', count(*) FROM stg_category_translation
    UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'fct_order_items', count(*) FROM fct_order_items
    UNION ALL SELECT 'fct_orders', count(*) FROM fct_orders
    UNION ALL SELECT 'bi_orders', count(*) FROM bi_orders
    UNION ALL SELECT 'bi_delivery_satisfaction', count(*) FROM bi_delivery_satisfaction
    UNION ALL SELECT 'bi_reviews_by_state', count(*) FROM bi_reviews_by_state
)
