WITH late_orders AS (
    SELECT *,
           epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS delay,
           epoch_us(order_delivered_carrier_date)
               - (SELECT epoch_us(max(shipping_limit_date)) FROM fct_order_items WHERE order_id = o.order_id) AS overrun
    FROM fct_orders o
    WHERE is_late_delivery = 1
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       CASE WHEN overrun >= delay THEN 'seller'
            WHEN overrun > 0 THEN 'both'
            WHEN overrun <= 0 THEN 'carrier'
            ELSE 'unknown' END AS cause,
       count(*) AS late_orders, avg(delay / 3.6e9) AS avg_hours_late, avg(avg_review_score) AS avg_review_score
FROM late_orders
GROUP BY ALL
