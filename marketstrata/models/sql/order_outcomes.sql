-- The staged orders with their delivery days and late flag.
SELECT *,
       date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE)::INT AS delivery_days,
       (order_delivered_customer_date > ifnull(order_estimated_delivery_date, 'infinity'))::INT AS is_late_delivery
FROM stg_orders
