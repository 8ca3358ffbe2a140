WITH months AS (
    SELECT ifnull(product_category_name_english, 'unknown') AS category,
           date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           count(*) AS lines, count(DISTINCT order_id) AS orders, ifnull(sum(item_total_value), 0) AS revenue
    FROM fct_order_items JOIN stg_orders USING (order_id) LEFT JOIN dim_products USING (product_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT months.*, earlier.revenue AS previous_revenue,
       (months.revenue - earlier.revenue) / nullif(earlier.revenue, 0) AS growth
FROM months LEFT JOIN months earlier
    ON earlier.category = months.category AND earlier.purchase_month = months.purchase_month - INTERVAL 1 MONTH
