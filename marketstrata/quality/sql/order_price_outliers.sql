WITH medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual_price
    FROM fct_order_items
    WHERE price > 0
    GROUP BY product_id
    HAVING count(*) >= 3
)
SELECT order_id, order_item_id, product_id, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price > 3 * usual_price THEN 'too_high'
            WHEN 3 * price < usual_price THEN 'too_low' END AS problem
FROM fct_order_items LEFT JOIN medians USING (product_id)
WHERE problem IS NOT NULL
