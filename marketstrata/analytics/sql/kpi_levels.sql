-- The dashboard's measures at every drill-down level and by month.
SELECT CASE grouping(order_status, customer_state, customer_city, purchase_month)
           WHEN 15 THEN 'total' WHEN 7 THEN 'status' WHEN 11 THEN 'state' WHEN 9 THEN 'city'
           WHEN 10 THEN 'state_month' ELSE 'month' END AS level,
       order_status, customer_state, customer_city, purchase_month,
       count(*) AS total_orders, count(delivered_value) AS delivered_orders,
       ifnull(sum(delivered_value), 0) AS revenue, avg(delivered_value) AS avg_ticket,
       avg(is_late_delivery) AS late_rate, avg(avg_review_score) AS avg_review_score
FROM (SELECT *, if(order_status = 'delivered', order_value, NULL) AS delivered_value FROM bi_orders)
GROUP BY GROUPING SETS ((), (order_status), (customer_state), (customer_state, customer_city),
                        (customer_state, purchase_month), (purchase_month))
