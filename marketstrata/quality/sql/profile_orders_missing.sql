SELECT count(*) AS total_rows, count(*) FILTER (order_approved_at IS NULL) AS missing_approved,
       count(*) FILTER (order_delivered_carrier_date IS NULL) AS missing_shipped,
       count(*) FILTER (order_delivered_customer_date IS NULL) AS missing_delivered
FROM raw_orders
