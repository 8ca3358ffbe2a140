-- The order fact with its late flag in words.
SELECT *, ifnull(['on_time', 'late'][is_late_delivery + 1], 'not_delivered') AS delivery_status FROM fct_orders
