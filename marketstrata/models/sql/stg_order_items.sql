SELECT order_id, order_item_id, product_id, seller_id, read_time(shipping_limit_date) AS shipping_limit_date,
       read_money(price) AS price, read_money(freight_value) AS freight_value
FROM raw_order_items
