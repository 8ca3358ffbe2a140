SELECT ifnull(outcome, 'all') AS first_delivery, count(*) AS customers,
       count(*) FILTER (order_count > 1) AS repeat_customers,
       repeat_customers / nullif(customers, 0) AS repurchase_rate
FROM (
    SELECT count(DISTINCT order_id) AS order_count,
           first(delivery_status ORDER BY order_purchase_timestamp, order_id, is_late_delivery DESC NULLS LAST)
               AS outcome
    FROM labelled_orders
    WHERE order_id IS NOT NULL AND customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)
GROUP BY ROLLUP (outcome)
