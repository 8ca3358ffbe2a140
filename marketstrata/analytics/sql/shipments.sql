-- Every combination of a line with its order, customer and seller, and the distance between the last two.
SELECT order_id, product_id, seller_state, customer_state, freight_value, delivery_days, is_late_delivery,
       2 * 6371 * asin(sqrt(
           sin(radians(customer_lat - seller_lat) / 2) ** 2
           + cos(radians(seller_lat)) * cos(radians(customer_lat)) * sin(radians(customer_lng - seller_lng) / 2) ** 2
       )) AS km
FROM fct_order_items JOIN order_outcomes USING (order_id)
JOIN dim_customers USING (customer_id) JOIN dim_sellers USING (seller_id)
