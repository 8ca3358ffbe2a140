-- Each seller with each order that it took part in.
SELECT DISTINCT seller_id, order_id FROM fct_order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL
