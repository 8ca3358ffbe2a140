WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM products_bought_together
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION SELECT partner, origin FROM reached JOIN links USING (product_id) WHERE origin < partner
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product_id
