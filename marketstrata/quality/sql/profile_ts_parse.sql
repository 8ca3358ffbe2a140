SELECT count(*) AS total_rows, count(order_purchase_timestamp) AS purchase_non_null,
       count(read_time(order_purchase_timestamp)) AS purchase_parses_ok
FROM raw_orders
