SELECT order_id, review_id, review_score, order_delivered_customer_date AS delivered_at,
       review_answer_timestamp AS answered_at, is_late_delivery
FROM order_outcomes JOIN stg_order_reviews USING (order_id)
WHERE review_score IN (1, 2) AND answered_at BETWEEN delivered_at AND delivered_at + INTERVAL 168 HOURS
