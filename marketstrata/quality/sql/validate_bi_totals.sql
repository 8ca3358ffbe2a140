SELECT check_name, ifnull(target, fact_rows) AS expected, ifnull(found, 0)::BIGINT AS actual,
       expected = actual AS passed
FROM (SELECT count(*) AS fact_rows FROM fct_orders), (
    SELECT 'bi_orders_rows' AS check_name, NULL AS target, count(*) AS found FROM bi_orders
    UNION ALL SELECT 'delivery_total', NULL, sum(total_orders) FROM bi_delivery_satisfaction
    UNION ALL SELECT 'state_total', NULL, sum(total_orders) FROM bi_reviews_by_state
    UNION ALL SELECT 'state_count', 27, count(customer_state) FROM bi_reviews_by_state
    UNION ALL SELECT 'orders_without_state', 0, count(*) FROM bi_orders WHERE customer_state IS NULL
)
