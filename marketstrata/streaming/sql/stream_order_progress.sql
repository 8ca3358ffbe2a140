SELECT order_id, last(order_status ORDER BY updated_at, update_id) AS current_status, count(*) AS updates,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
       min(updated_at) FILTER (order_status = 'delivered') AS first_delivered_at,
       ifnull(current_status, '') NOT IN ('delivered', 'canceled', 'unavailable') AS is_open
FROM typed_updates GROUP BY order_id
