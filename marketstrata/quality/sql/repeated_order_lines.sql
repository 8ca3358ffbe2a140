SELECT order_id, order_item_id, count(*) AS duplicate_count
FROM fct_order_items GROUP BY ALL HAVING duplicate_count > 1
