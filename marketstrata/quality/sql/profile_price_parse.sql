SELECT count(*) AS total_rows, count(read_number(price)) AS price_ok, count(read_number(freight_value)) AS freight_ok
FROM raw_order_items
