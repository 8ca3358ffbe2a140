-- The lines of delivered orders, each once however often its order is repeated.
SELECT * FROM fct_order_items WHERE order_id IN (SELECT order_id FROM stg_orders WHERE order_status = 'delivered')
