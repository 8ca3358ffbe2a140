SELECT order_status, count(*) AS row_count,
       count(*) FILTER (order_approved_at IS NULL) AS missing_approved,
       count(*) FILTER (order_delivered_carrier_date IS NULL) AS missing_shipped,
       count(*) FILTER (order_delivered_customer_date IS NULL) AS missing_delivered,
       (row_number() OVER (ORDER BY count(*) DESC, order_status NULLS LAST))::INT AS position
FROM raw_orders GROUP BY order_status
