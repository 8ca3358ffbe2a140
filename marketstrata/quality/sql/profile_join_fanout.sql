WITH links (left_model, right_model, column_name) AS (
    VALUES ('stg_orders', 'stg_customers', 'customer_id'),
           ('stg_orders', 'stg_order_items', 'order_id'),
           ('stg_orders', 'stg_order_payments', 'order_id'),
           ('stg_orders', 'stg_order_reviews', 'order_id'),
           ('stg_order_items', 'stg_products', 'product_id'),
           ('stg_order_items', 'stg_sellers', 'seller_id'),
           ('stg_products', 'stg_category_translation', 'product_category_name')
), kept_rows (right_model, matches) AS (
    SELECT 'stg_customers',
           (SELECT count(*) FROM stg_customers WHERE customer_id = kept.customer_id)
    FROM stg_orders kept
    UNION ALL
    SELECT 'stg_order_items',
           (SELECT count(*) FROM stg_order_items WHERE order_id = kept.order_id)
    FROM stg_orders kept
    UNION ALL
    SELECT 'stg_order_payments',
           (SELECT count(*) FROM stg_order_payments WHERE order_id = kept.order_id)
    FROM stg_orders kept
    UNION ALL
    SELECT 'stg_order_reviews',
           (SELECT count(*) FROM stg_order_reviews WHERE order_id = kept.order_id)
    FROM stg_orders kept
    UNION ALL
    SELECT 'stg_products',
           (SELECT count(*) FROM stg_products WHERE product_id = kept.product_id)
    FROM stg_order_items kept
    UNION ALL
    SELECT 'stg_sellers',
           (SELECT count(*) FROM stg_sellers WHERE seller_id = kept.seller_id)
    FROM stg_order_items kept
    UNION ALL
    SELECT 'stg_category_translation',
           (SELECT count(*) FROM stg_category_translation WHERE product_category_name = kept.product_category_name)
    FROM stg_products kept
)
SELECT left_model, right_model, column_name, count(matches) AS left_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches > 1) AS multiplied_rows,
       ifnull(max(matches), 0) AS most_matches,
       ifnull(sum(if(matches = 0, 1, matches)), 0)::DECIMAL(38, 0) AS joined_rows,
       avg(if(matches = 0, 1, matches)) AS fanout
FROM links LEFT JOIN kept_rows USING (right_model)
GROUP BY left_model, right_model, column_name
