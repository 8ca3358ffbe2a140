SELECT customer_state, count(*) AS deliveries, avg(is_late_delivery) AS late_rate,
       avg(order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE) AS avg_promised_days,
       list_sort(list(delivery_days))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(delivery_days))[(95 * count(*) + 99) // 100] + 1 AS safe_promise_days
FROM order_outcomes JOIN stg_customers USING (customer_id)
WHERE delivery_days IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY customer_state
