SELECT 'dim_customers' AS model, count(*) AS row_count, count(DISTINCT customer_id) AS key_count,
       count(*) FILTER (customer_lat IS NULL) AS incomplete_rows, NULL::DECIMAL(38, 2) AS total_value
FROM dim_customers
UNION ALL
SELECT 'dim_sellers', count(*), count(DISTINCT seller_id), count(*) FILTER (seller_lat IS NULL), NULL
FROM dim_sellers
UNION ALL
SELECT 'dim_products', count(*), count(DISTINCT product_id),
       count(*) FILTER (product_category_name_english = 'unknown'), NULL
FROM dim_products
UNION ALL
SELECT 'fct_order_items', count(*), count(DISTINCT order_id), count(*) FILTER (item_total_value IS NULL),
       ifnull(sum(item_total_value), 0)
FROM fct_order_items
UNION ALL
SELECT 'fct_orders', count(*), count(DISTINCT order_id), count(*) FILTER (customer_unique_id IS NULL),
       ifnull(sum(order_value), 0)
FROM fct_orders
