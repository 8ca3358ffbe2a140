SELECT *, count(*) AS row_count
FROM (
    SELECT 'raw_orders' AS table_name, _source_file AS source_file, _loaded_at AS loaded_at FROM raw_orders
    UNION ALL SELECT 'raw_customers', _source_file, _loaded_at FROM raw_customers
    UNION ALL SELECT 'raw_order_items', _source_file, _loaded_at FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', _source_file, _loaded_at FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', _source_file, _loaded_at FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', _source_file, _loaded_at FROM raw_products
    UNION ALL SELECT 'raw_sellers', _source_file, _loaded_at FROM raw_sellers
    UNION ALL SELECT 'raw_geolocation', _source_file, _loaded_at FROM raw_geolocation
    UNION ALL SELECT 'raw_category_translation', _source_file, _loaded_at FROM raw_category_translation
)
GROUP BY ALL
