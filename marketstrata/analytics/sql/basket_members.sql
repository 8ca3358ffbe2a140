-- Each product of each order once, with the number of orders that hold the product.
SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
FROM (SELECT DISTINCT order_id, product_id FROM fct_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
