WITH steps(order_id, customer_id, order_status, purchased, approved, shipped, delivered) AS (SELECT * FROM stg_orders)
SELECT order_id, order_status, rule, (epoch_us(earlier) - epoch_us(later)) / 3600e6 AS gap_hours
FROM steps, LATERAL (VALUES
    ('approved_before_purchase', purchased, approved), ('shipped_before_approval', approved, shipped),
    ('delivered_before_shipping', shipped, delivered), ('delivered_before_purchase', purchased, delivered)
) rules(rule, earlier, later)
WHERE later < earlier
UNION ALL
SELECT order_id, order_status, if(delivered IS NULL, 'delivered_without_date', 'date_without_delivered'), NULL
FROM steps WHERE (order_status IS DISTINCT FROM 'delivered') = (delivered IS NOT NULL)
