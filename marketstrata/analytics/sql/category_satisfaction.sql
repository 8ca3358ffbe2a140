WITH contents AS (
    SELECT DISTINCT order_id, ifnull(product_category_name_english, 'unknown') AS category
    FROM fct_order_items LEFT JOIN dim_products USING (product_id)
)
SELECT category, count(*) AS orders, avg(is_late_delivery) AS late_rate, avg(o.avg_review_score) AS avg_review_score,
       avg(o.avg_review_score) FILTER (is_late_delivery = 0) AS on_time_review_score
FROM contents JOIN fct_orders o USING (order_id)
GROUP BY category
