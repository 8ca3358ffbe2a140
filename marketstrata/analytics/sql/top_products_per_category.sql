WITH sold AS (
    SELECT product_id, count(*) AS units, ifnull(sum(item_total_value), 0) AS revenue
    FROM delivered_lines WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id))::INT AS position,
       product_id, units, revenue
FROM (
    SELECT DISTINCT sold.*, ifnull(product_category_name_english, 'unknown') AS category
    FROM sold LEFT JOIN dim_products USING (product_id)
)
QUALIFY position <= 10
