SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, payment_type,
       count(*) AS payments, count(DISTINCT order_id) AS orders, ifnull(sum(payment_value), 0) AS paid_value,
       paid_value / nullif(sum(paid_value) OVER (PARTITION BY purchase_month), 0) AS value_share,
       avg(payment_installments) AS avg_installments
FROM stg_order_payments JOIN stg_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY purchase_month, payment_type
