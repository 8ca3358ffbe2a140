SELECT customer_state, count(*) AS total_orders, avg(avg_review_score) AS avg_review_score
FROM bi_orders GROUP BY ALL
