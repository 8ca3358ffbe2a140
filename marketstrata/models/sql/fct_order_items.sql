SELECT *, price + freight_value AS item_total_value FROM stg_order_items
