SELECT DISTINCT seller_id, delivery_date, count(*) OVER (PARTITION BY seller_id, delivery_date) AS deliveries,
       count(*) OVER recent AS deliveries_30d, (sum(is_late_delivery) OVER recent)::BIGINT AS late_30d,
       late_30d / deliveries_30d AS late_rate_30d
FROM (
    SELECT seller_id, order_delivered_customer_date::DATE AS delivery_date, is_late_delivery
    FROM seller_orders JOIN order_outcomes USING (order_id) WHERE delivery_date IS NOT NULL
)
WINDOW recent AS (PARTITION BY seller_id ORDER BY delivery_date RANGE INTERVAL 29 DAYS PRECEDING)
