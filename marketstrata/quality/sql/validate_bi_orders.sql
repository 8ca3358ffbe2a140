SELECT order_id, order_status, order_value, is_late_delivery, avg_review_score,
       count(*) AS fact_rows, sum(greatest(addresses, 1))::BIGINT AS view_rows
FROM fct_orders
LEFT JOIN (SELECT customer_id, count(*) AS addresses FROM stg_customers GROUP BY ALL) USING (customer_id)
GROUP BY ALL HAVING view_rows <> fact_rows
