WITH live AS (
    SELECT order_purchase_timestamp::DATE AS placed, order_delivered_customer_date::DATE AS delivered,
           order_estimated_delivery_date::DATE AS estimated
    FROM stg_orders
    WHERE ifnull(order_status, '') NOT IN ('canceled', 'unavailable') AND ifnull(delivered, placed) >= placed
), calendar AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT day, count(*) FILTER (placed = day) AS placed_orders, count(*) FILTER (delivered = day) AS delivered_orders,
       count(placed) FILTER (delivered IS DISTINCT FROM day) AS open_orders,
       count(*) FILTER (delivered IS DISTINCT FROM day AND estimated < day) AS overdue_orders
FROM calendar LEFT JOIN live ON day BETWEEN placed AND ifnull(delivered, 'infinity')
GROUP BY day
