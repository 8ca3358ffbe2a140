-- A value is wrapped in a list so that null counts as one.
WITH keys (model, key_value, row_count, conflicting_columns) AS (
    SELECT 'stg_orders', order_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
        if(count(DISTINCT [order_purchase_timestamp]) > 1, 'order_purchase_timestamp', NULL),
        if(count(DISTINCT [order_approved_at]) > 1, 'order_approved_at', NULL),
        if(count(DISTINCT [order_delivered_carrier_date]) > 1, 'order_delivered_carrier_date', NULL),
        if(count(DISTINCT [order_delivered_customer_date]) > 1, 'order_delivered_customer_date', NULL),
        if(count(DISTINCT [order_estimated_delivery_date]) > 1, 'order_estimated_delivery_date', NULL)
    )
    FROM stg_orders GROUP BY order_id
    UNION ALL
    SELECT 'stg_customers', customer_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [customer_unique_id]) > 1, 'customer_unique_id', NULL),
        if(count(DISTINCT [customer_zip_code_prefix]) > 1, 'customer_zip_code_prefix', NULL),
        if(count(DISTINCT [customer_city]) > 1, 'customer_city', NULL),
        if(count(DISTINCT [customer_state]) > 1, 'customer_state', NULL)
    )
    FROM stg_customers GROUP BY customer_id
    UNION ALL
    SELECT 'stg_order_items', order_id || ',' || order_item_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [seller_id]) > 1, 'seller_id', NULL),
        if(count(DISTINCT [shipping_limit_date]) > 1, 'shipping_limit_date', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [freight_value]) > 1, 'freight_value', NULL)
    )
    FROM stg_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'stg_order_payments', order_id || ',' || payment_sequential, count(*), concat_ws(
        ',',
        if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
        if(count(DISTINCT [payment_installments]) > 1, 'payment_installments', NULL),
        if(count(DISTINCT [payment_value]) > 1, 'payment_value', NULL)
    )
    FROM stg_order_payments GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'stg_order_reviews', review_id || ',' || order_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [review_score]) > 1, 'review_score', NULL),
        if(count(DISTINCT [review_comment_title]) > 1, 'review_comment_title', NULL),
        if(count(DISTINCT [review_comment_message]) > 1, 'review_comment_message', NULL),
        if(count(DISTINCT [review_creation_date]) > 1, 'review_creation_date', NULL),
        if(count(DISTINCT [review_answer_timestamp]) > 1, 'review_answer_timestamp', NULL)
    )
    FROM stg_order_reviews GROUP BY review_id, order_id
    UNION ALL
    SELECT 'stg_products', product_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [product_category_name]) > 1, 'product_category_name', NULL),
        if(count(DISTINCT [product_name_length]) > 1, 'product_name_length', NULL),
        if(count(DISTINCT [product_description_length]) > 1, 'product_description_length', NULL),
        if(count(DISTINCT [product_photos_qty]) > 1, 'product_photos_qty', NULL),
        if(count(DISTINCT [product_weight_g]) > 1, 'product_weight_g', NULL),
        if(count(DISTINCT [product_length_cm]) > 1, 'product_length_cm', NULL),
        if(count(DISTINCT [product_height_cm]) > 1, 'product_height_cm', NULL),
        if(count(DISTINCT [product_width_cm]) > 1, 'product_width_cm', NULL)
    )
    FROM stg_products GROUP BY product_id
    UNION ALL
    SELECT 'stg_sellers', seller_id, count(*), concat_ws(
        ',',
        if(count(DISTINCT [seller_zip_code_prefix]) > 1, 'seller_zip_code_prefix', NULL),
        if(count(DISTINCT [seller_city]) > 1, 'seller_city', NULL),
        if(count(DISTINCT [seller_state]) > 1, 'seller_state', NULL)
    )
    FROM stg_sellers GROUP BY seller_id
    UNION ALL
    SELECT 'stg_category_translation', product_category_name, count(*), concat_ws(
        ',',
        if(count(DISTINCT [product_category_name_english]) > 1, 'product_category_name_english', NULL)
    )
    FROM stg_category_translation GROUP BY product_category_name
)
SELECT * FROM keys WHERE key_value IS NOT NULL AND row_count > 1
