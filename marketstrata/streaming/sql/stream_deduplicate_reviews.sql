SELECT DISTINCT * FROM stg_order_reviews
