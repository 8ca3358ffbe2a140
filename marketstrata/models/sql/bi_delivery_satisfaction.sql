SELECT delivery_status, count(order_id) AS total_orders, avg(avg_review_score) AS avg_review_score
FROM labelled_orders GROUP BY ALL
