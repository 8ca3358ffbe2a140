SELECT order_id, order_status, customer_state, customer_city,
       date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS purchase_month,
       order_value, is_late_delivery, avg_review_score
FROM fct_orders LEFT JOIN stg_customers USING (customer_id)
