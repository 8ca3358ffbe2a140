SELECT delivery_status, count(*) AS reviewed_orders, count(*) FILTER (len(scores) > 1) AS multi_review_orders,
       sum(len(scores))::BIGINT AS reviews, avg(avg_review_score) AS mean_per_order,
       list_avg(flatten(list(scores))) AS mean_per_review
FROM labelled_orders JOIN (
    SELECT order_id, list(review_score) AS scores FROM stg_order_reviews WHERE review_score IS NOT NULL GROUP BY ALL
) USING (order_id)
GROUP BY ALL
