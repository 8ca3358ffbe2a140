SELECT purchased::DATE AS purchase_date, count(*) AS orders,
       count(*) FILTER (trim(order_status, ' ') = 'delivered') AS delivered_orders,
       count(*) FILTER (read_time(order_delivered_customer_date) > read_time(order_estimated_delivery_date))
           AS late_deliveries
FROM (SELECT *, read_time(order_purchase_timestamp) AS purchased FROM raw_orders)
WHERE epoch_us(_loaded_at) <= epoch_us(purchased + INTERVAL 60 DAYS) GROUP BY ALL
