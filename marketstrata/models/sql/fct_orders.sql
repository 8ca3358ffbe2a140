SELECT o.order_id, o.customer_id, customer_unique_id,
       o.* EXCLUDE (order_id, customer_id, delivery_days, is_late_delivery),
       ifnull(lines.price, 0) AS items_value, ifnull(lines.freight, 0) AS freight_value,
       ifnull(lines.total, 0) AS order_value, ifnull(lines.units, 0) AS total_items_quantity,
       ifnull(paid.total, 0) AS total_payment_value, ifnull(paid.payments, 0) AS total_payments_count,
       (SELECT avg(review_score) FROM stg_order_reviews WHERE order_id = o.order_id) AS avg_review_score,
       delivery_days, is_late_delivery
FROM order_outcomes o LEFT JOIN stg_customers USING (customer_id),
LATERAL (
    SELECT sum(price) AS price, sum(freight_value) AS freight, sum(item_total_value) AS total,
           count(order_item_id) AS units
    FROM fct_order_items WHERE order_id = o.order_id
) lines,
LATERAL (
    SELECT sum(payment_value) AS total, count(payment_sequential) AS payments
    FROM stg_order_payments WHERE order_id = o.order_id
) paid
