SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (orders_a * orders_b) AS lift
FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b HAVING pair_orders >= 2
