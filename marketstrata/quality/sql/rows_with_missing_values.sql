SELECT model, column_name, order_id, order_item_id, customer_id, customer_unique_id, product_id, seller_id
FROM (
    SELECT 'dim_customers' AS model, 'customer_id' AS column_name, * FROM dim_customers
    UNION ALL BY NAME SELECT 'dim_products' AS model, 'product_id' AS column_name, * FROM dim_products
    UNION ALL BY NAME SELECT 'dim_sellers' AS model, 'seller_id' AS column_name, * FROM dim_sellers
    UNION ALL BY NAME
    SELECT 'fct_order_items' AS model,
           unnest(['order_id', 'order_item_id', 'product_id', 'seller_id']) AS column_name, *
    FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'fct_orders' AS model, unnest(['order_id', 'customer_id', 'order_value']) AS column_name, *
    FROM fct_orders
)
WHERE CASE column_name WHEN 'order_id' THEN order_id WHEN 'order_item_id' THEN order_item_id
                       WHEN 'customer_id' THEN customer_id WHEN 'product_id' THEN product_id
                       WHEN 'seller_id' THEN seller_id ELSE order_value::VARCHAR END IS NULL
