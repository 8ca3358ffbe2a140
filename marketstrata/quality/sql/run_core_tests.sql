WITH declared AS (
    SELECT model, unnest(columns) AS column_name, test FROM (VALUES
        ('dim_customers', 'unique', ['customer_id']), ('dim_customers', 'not_null', ['customer_id']),
        ('dim_products', 'unique', ['product_id']), ('dim_products', 'not_null', ['product_id']),
        ('dim_sellers', 'unique', ['seller_id']), ('dim_sellers', 'not_null', ['seller_id']),
        ('fct_order_items', 'not_null', ['order_id', 'order_item_id', 'product_id', 'seller_id']),
        ('fct_order_items', 'relationships', ['order_id', 'product_id', 'seller_id']),
        ('fct_order_items', 'unique_grain', ['order_id,order_item_id']),
        ('fct_orders', 'unique', ['order_id']),
        ('fct_orders', 'not_null', ['order_id', 'customer_id', 'order_value']),
        ('fct_orders', 'relationships', ['customer_id'])
    ) tests(model, test, columns)
), found AS (
    SELECT model, column_name, test, 1 AS failures FROM repeated_keys JOIN declared USING (model) WHERE test = 'unique'
    UNION ALL SELECT model, column_name, 'not_null', 1 FROM rows_with_missing_values
    UNION ALL SELECT child_model, column_name, 'relationships', child_rows FROM orphaned_keys
    UNION ALL SELECT 'fct_order_items', 'order_id,order_item_id', 'unique_grain', 1 FROM repeated_order_lines
)
SELECT model, column_name, test, ifnull(sum(failures), 0)::BIGINT AS failures, count(failures) = 0 AS passed
FROM declared LEFT JOIN found USING (model, column_name, test) GROUP BY model, column_name, test
