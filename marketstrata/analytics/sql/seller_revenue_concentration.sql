SELECT *, row_number() OVER ranking AS position, sum(revenue) OVER ranking AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT seller_id, ifnull(sum(item_total_value), 0) AS revenue
    FROM delivered_lines WHERE seller_id IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY revenue DESC, seller_id)
