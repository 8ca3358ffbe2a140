WITH known AS (
    SELECT DISTINCT order_id, true AS has_order FROM raw_orders
), cost AS (
    SELECT order_id, sum(item_total_value) AS due, count(*) > count(item_total_value) AS cost_gap
    FROM fct_order_items GROUP BY ALL
), payments AS (
    SELECT order_id, sum(payment_value) AS paid, count(*) > count(payment_value) AS payment_gap
    FROM stg_order_payments GROUP BY ALL
)
SELECT order_id, ifnull(due, 0) AS order_value, ifnull(paid, 0) AS paid_value, paid_value - order_value AS difference,
       CASE WHEN has_order IS NULL THEN 'no_order' WHEN cost_gap IS NULL THEN 'no_lines'
            WHEN payment_gap IS NULL THEN 'no_payment' WHEN cost_gap OR payment_gap THEN 'unreadable_amount'
            WHEN difference = 0 THEN 'matched' WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM known FULL JOIN cost USING (order_id) FULL JOIN payments USING (order_id)
WHERE order_id IS NOT NULL
