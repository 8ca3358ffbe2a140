SELECT seller_state, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
       ifnull(sum(freight_value), 0) AS freight_value, avg(km) AS avg_distance_km,
       avg(delivery_days) AS avg_delivery_days, avg(is_late_delivery) AS late_rate
FROM shipments GROUP BY ALL
