WITH volumes AS (
    SELECT seller_id, count(*) AS lines, count(DISTINCT product_id) AS products,
           count(*) FILTER (EXISTS (
               SELECT 1 FROM stg_orders
               WHERE order_id = line.order_id AND order_delivered_carrier_date > line.shipping_limit_date
           )) AS late_handover_lines
    FROM fct_order_items line WHERE seller_id IS NOT NULL GROUP BY seller_id
), takings AS (
    SELECT seller_id, sum(item_total_value) AS total FROM delivered_lines GROUP BY ALL
), outcomes AS (
    SELECT seller_id, count(*) AS order_count, avg(is_late_delivery) AS late_rate,
           avg(delivery_days) AS avg_delivery_days, avg(avg_review_score) AS avg_review_score
    FROM seller_orders JOIN fct_orders USING (order_id) GROUP BY ALL
)
SELECT seller_id, lines, products, ifnull(total, 0) AS revenue, late_handover_lines,
       ifnull(order_count, 0) AS orders, late_rate, avg_delivery_days, avg_review_score
FROM volumes LEFT JOIN takings USING (seller_id) LEFT JOIN outcomes USING (seller_id)
