SELECT count(*) AS total_rows, count(*) FILTER (NOT has_order) AS items_without_order
FROM (SELECT EXISTS (SELECT 1 FROM raw_orders WHERE order_id = line.order_id) AS has_order FROM raw_order_items line)
