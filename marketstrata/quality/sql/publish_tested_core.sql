WITH stacked AS (
    SELECT 'dim_customers' AS model, [customer_id] AS row_key, row_key AS required, to_json(own) AS content,
           NULL::DECIMAL(38, 2) AS amount
    FROM dim_customers own
    UNION ALL SELECT 'dim_sellers', [seller_id], [seller_id], to_json(own), NULL FROM dim_sellers own
    UNION ALL SELECT 'dim_products', [product_id], [product_id], to_json(own), NULL FROM dim_products own
    UNION ALL SELECT 'fct_orders', [order_id], [order_id, customer_id], to_json(own), order_value FROM fct_orders own
    UNION ALL SELECT 'fct_order_items', [order_id, order_item_id], [order_id, product_id, seller_id, order_item_id],
                     to_json(own), ifnull(item_total_value, 0)
    FROM fct_order_items own
), screened AS MATERIALIZED (
    SELECT *, CASE
        WHEN incomplete THEN 'null_value'
        WHEN count(DISTINCT content) OVER (PARTITION BY model, row_key, incomplete) > 1 THEN 'conflict'
        WHEN row_number() OVER (PARTITION BY model, row_key, incomplete) > 1 THEN 'copy'
    END AS flaw
    FROM (SELECT *, list_count(required) < len(required) AS incomplete FROM stacked)
), flawless AS (
    SELECT model || ' ' || row_key[1] AS name, model, required FROM screened WHERE flaw IS NULL
), parents AS (
    SELECT name FROM flawless
    WHERE model LIKE 'dim%' OR model = 'fct_orders' AND 'dim_customers ' || required[2] IN (SELECT name FROM flawless)
)
SELECT model,
       CASE
           WHEN flaw IS NOT NULL THEN flaw
           WHEN model || ' ' || row_key[1] IN (FROM parents) THEN 'published'
           WHEN model = 'fct_order_items' AND 'fct_orders ' || required[1] IN (FROM parents)
               AND 'dim_products ' || required[2] IN (FROM parents)
               AND 'dim_sellers ' || required[3] IN (FROM parents) THEN 'published'
           ELSE 'orphan'
       END AS outcome,
       count(*) AS row_count, sum(amount) AS total_value
FROM screened
GROUP BY model, outcome
