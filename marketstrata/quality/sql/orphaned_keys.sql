SELECT *, count(*) AS child_rows
FROM (
    SELECT 'fct_order_items' AS child_model, 'order_id' AS column_name, 'fct_orders' AS parent_model,
           order_id AS missing_value
    FROM fct_order_items ANTI JOIN fct_orders USING (order_id)
    UNION ALL SELECT 'fct_order_items', 'product_id', 'dim_products', product_id
    FROM fct_order_items ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'fct_order_items', 'seller_id', 'dim_sellers', seller_id
    FROM fct_order_items ANTI JOIN dim_sellers USING (seller_id)
    UNION ALL SELECT 'fct_orders', 'customer_id', 'dim_customers', customer_id
    FROM fct_orders ANTI JOIN dim_customers USING (customer_id)
)
WHERE missing_value IS NOT NULL GROUP BY ALL
