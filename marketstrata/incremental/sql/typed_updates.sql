-- The order updates, cleaned and typed like the staged orders.
SELECT order_id, customer_id, trim(order_status, ' ') AS order_status,
       read_time(order_purchase_timestamp) AS order_purchase_timestamp,
       read_time(order_approved_at) AS order_approved_at,
       read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
       read_time(order_delivered_customer_date) AS order_delivered_customer_date,
       read_time(order_estimated_delivery_date) AS order_estimated_delivery_date, update_id, updated_at
FROM raw_order_updates WHERE order_id IS NOT NULL
