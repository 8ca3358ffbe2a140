SELECT profile,
       (row_number() OVER (PARTITION BY profile ORDER BY count(*) DESC, key_value NULLS LAST))::INT AS position,
       key_value, count(*) AS row_count
FROM (
    SELECT 'zip_prefixes' AS profile, geolocation_zip_code_prefix AS key_value FROM raw_geolocation
    UNION ALL SELECT 'review_ids', review_id FROM raw_order_reviews
    UNION ALL SELECT 'lines_per_order', order_id FROM raw_order_items
    UNION ALL SELECT 'payments_per_order', order_id FROM raw_order_payments
)
GROUP BY profile, key_value
HAVING row_count > 1 OR profile IN ('zip_prefixes', 'lines_per_order')
QUALIFY position <= 10
