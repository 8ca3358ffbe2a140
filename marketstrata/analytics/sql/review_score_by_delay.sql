SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
       count(*) AS orders, count(score) AS reviewed_orders, avg(score) AS avg_review_score,
       avg((score <= 2)::INT) AS low_score_share
FROM (SELECT * RENAME (avg_review_score AS score) FROM fct_orders)
WHERE days_late IS NOT NULL GROUP BY ALL
